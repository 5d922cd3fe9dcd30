"""The stored sales star schema: built whole, then kept up to date as orders are delivered.

The star lies where later applications find it. A rebuild makes a new version and leaves
the one in use as it is until all its tables are written. A delivery adds rows to three
tables, ``dim_order``, ``dim_time`` and ``fact_sales``; the star then equals one built from
all orders at once.

Which orders are in the star is known from ``loaded_orders``, the cleaned orders by month
of purchase. A delivery is compared with those of its own months only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import warehouse
from bazaar.plans.marketplace import Marketplace
from bazaar.session import durable_path
from bazaar.sources.loads import LOAD, LoadedTables
from bazaar.sources.store import complete_version, latest_version, new_version

MONTH = "purchase_month"
LOADED_ORDERS = "loaded_orders"


def star_folder(spark: SparkSession, data_dir: str) -> str:
    return durable_path(spark, data_dir, "star")


def with_month(df: DataFrame, day: str) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(day, "yyyy-MM"))


def stored_star(spark: SparkSession, folder: str) -> LoadedTables:
    """The newest whole star below ``folder``; FileNotFoundError if none was built."""
    return LoadedTables(spark, latest_version(spark, folder))


def build(mk: Marketplace, folder: str) -> LoadedTables:
    """Store all eight tables as a new version below ``folder``, which replaces the last one when it is whole.

    The key of each dimension must be unique.
    """
    version = new_version(folder)
    star = LoadedTables(mk.spark, version)
    load = star.start()
    orders = star.write(with_month(mk.clean("shop_orders"), "order_purchase_timestamp"), LOADED_ORDERS, load, MONTH).drop(MONTH)
    made = {
        "dim_order": warehouse.dim_order(orders),
        "dim_time": warehouse.dim_time(orders),
        "fact_sales": warehouse.fact_sales(mk.clean("order_items"), orders),
    }
    for name in warehouse.STAR_TABLES:
        df = made[name] if name in made else mk.star_table(name)
        stored = star.write(with_month(df, "date"), name, load, MONTH) if name == "fact_sales" else star.write(df, name, load)
        keys = warehouse.DIMENSION_KEYS.get(name)
        if keys and not warehouse.duplicate_keys(stored, keys).isEmpty():
            raise ValueError(f"{name}: key {keys} is not unique")
    star.commit(load)
    complete_version(mk.spark, version)
    return star


def add_orders(mk: Marketplace, star: LoadedTables) -> str | None:
    """Add the orders of ``mk`` that the star doesn't have yet, and return the name of the load, or None if there were none.

    ``mk`` has the delivered orders and all order lines, so lines that came before their
    order enter ``fact_sales`` now. Nothing counts before the load is whole.
    """
    delivered = with_month(mk.clean("shop_orders"), "order_purchase_timestamp")
    # One row for each month of the calendar.
    months = [r[0] for r in delivered.select(MONTH).distinct().collect()]
    there = F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() & F.lit(None in months))
    known = star.read(LOADED_ORDERS).where(there).select(delivered.columns)
    load = star.start()
    new = star.write(delivered.subtract(known), LOADED_ORDERS, load, MONTH)
    if new.isEmpty():
        return None
    star.write(warehouse.dim_order(new).subtract(warehouse.dim_order(known)), "dim_order", load)
    star.write(warehouse.dim_time(new).subtract(warehouse.dim_time(known)), "dim_time", load)
    star.write(with_month(warehouse.fact_sales(mk.clean("order_items"), new), "date"), "fact_sales", load, MONTH)
    star.commit(load)
    return load


def _counts(star: LoadedTables, columns) -> DataFrame:
    parts = [star.read(n, load_column=True).agg(*columns).select(F.lit(n).alias("table_name"), "*") for n in warehouse.STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


def row_counts(star: LoadedTables) -> DataFrame:
    """The rows of each table."""
    return _counts(star, [F.count(F.lit(1)).alias("row_count")])


def growth(star: LoadedTables, load: str | None) -> DataFrame:
    """The rows of each table before and after ``load`` and those that it added."""
    added = F.count_if(F.col(LOAD) >= load) if load else F.lit(0).cast("long")
    rows = _counts(star, [F.count(F.lit(1)).alias("rows_after"), added.alias("rows_added")])
    return rows.select("table_name", (F.col("rows_after") - F.col("rows_added")).alias("rows_before"), "rows_added", "rows_after")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight star tables, replacing earlier versions, and report
    their row counts. ``fact_sales`` is partitioned by purchase month so
    month filters prune files. Dimension keys are checked for uniqueness."""
    return row_counts(build(Marketplace(spark, data_dir), star_folder(spark, data_dir)))
