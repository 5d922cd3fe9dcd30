"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from bazaar.sources.tables import RAW_TABLES


def normalize(value, digits: int = 6, places: int | None = None):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if places is not None:
            value = round(value, places)
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits, places) for v in value)
    if isinstance(value, bool):
        return bool(value)
    return value


def rows_multiset(rows, digits: int = 6, places: int | None = None) -> Counter:
    return Counter(tuple(normalize(v, digits, places) for v in row) for row in rows)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{data_dir}/{name}.parquet')")
    return con


def assert_same(spark_df, con, sql: str, digits: int = 6, places: int | None = None) -> None:
    """Equal multisets after rounding floats to ``digits`` significant
    digits (and first to ``places`` decimals, for values that can be
    floating-point noise around zero)."""
    got = rows_multiset(spark_df.collect(), digits, places)
    expected = rows_multiset(con.execute(sql).fetchall(), digits, places)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
