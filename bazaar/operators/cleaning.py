"""Declarative cleaning recipes for the raw marketplace tables.

A recipe runs in a fixed order, each step a lazy DataFrame transformation:

1. remove exact duplicate rows, or keep the first row per key in file order;
2. drop rows missing a required column (null, or text that is blank);
3. parse typed columns (text timestamps, decimal text, doubles);
4. rename columns;
5. drop columns.

Missing-value tests run on the raw text, before parsing, so a junk timestamp
keeps its row and becomes null. Duplicate removal is an aggregation, so Spark
combines copies map-side before the shuffle and a hot group of copies never
lands whole on one task.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.columns import (
    decimal_from_text,
    flatten_line_breaks,
    is_missing,
    parse_timestamp,
)
from bazaar.sources.tables import POSITION


@dataclass(frozen=True)
class Recipe:
    """How to clean one table. Every field is optional."""

    table: str
    first_per_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    doubles: tuple[str, ...] = ()
    decimal_text: dict[str, tuple[int, int]] = field(default_factory=dict)
    ints: tuple[str, ...] = ()
    flatten: tuple[str, ...] = ()
    casts: dict[str, str] = field(default_factory=dict)  # column -> int, float, str, bool or datetime
    renames: dict[str, str] = field(default_factory=dict)
    drops: tuple[str, ...] = ()

    @property
    def needs_position(self) -> bool:
        return bool(self.first_per_key)


# The recipes of the eight raw tables.
RECIPES: dict[str, Recipe] = {
    "customers": Recipe("customers"),
    "geolocation": Recipe(
        "geolocation",
        first_per_key=("geolocation_zip_code_prefix",),
        decimal_text={"geolocation_lat": (33, 30), "geolocation_lng": (33, 30)},
    ),
    "shop_orders": Recipe(
        "shop_orders",
        required=("order_delivered_carrier_date", "order_delivered_customer_date"),
        timestamps=(
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
    ),
    "order_items": Recipe(
        "order_items",
        timestamps=("shipping_limit_date",),
        doubles=("price", "freight_value"),
        renames={"freight_value": "freight_cost", "order_item_id": "items_ordered"},
    ),
    "order_payments": Recipe(
        "order_payments",
        doubles=("payment_value",),
        renames={"payment_sequential": "payment_methods"},
    ),
    "order_reviews": Recipe(
        "order_reviews",
        required=(
            "review_id",
            "review_score",
            "review_creation_date",
            "review_answer_timestamp",
            "review_comment_message",
        ),
        timestamps=("review_creation_date", "review_answer_timestamp"),
        flatten=("review_comment_message",),
    ),
    "products": Recipe(
        "products",
        required=(
            "product_category_name",
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
        ),
    ),
    "sellers": Recipe("sellers"),
}


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column collapse to one."""
    return df.dropDuplicates()


def first_row_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order_col: str = POSITION) -> DataFrame:
    """Keep, per key, the row that comes first by ``order_col``.

    ``min_by`` is a two-value aggregate buffer, so Spark pre-aggregates per
    partition and a hot key costs one buffer per task, not one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def missing_condition(df: DataFrame, columns) -> "F.Column":
    """True when any listed column is null or (for text) blank."""
    types = dict(df.dtypes)
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_missing(c, text=types[c] == "string")
    return cond


def drop_missing(df: DataFrame, columns) -> DataFrame:
    if not columns:
        return df
    return df.filter(~missing_condition(df, columns))


def cast_by_name(df: DataFrame, column: str, kind: str) -> Column:
    """``column`` as int, float, str, bool or datetime; null stays null.

    A value that is no number stops an int or float cast with an error. Numbers are
    true unless 0, texts unless empty. Text that is no timestamp becomes null. With an
    unknown ``kind`` the column stays as it is, with a warning.
    """
    c, text = F.col(column), isinstance(df.schema[column].dataType, T.StringType)
    if kind in ("int", "float"):
        target = {"int": "bigint", "float": "double"}[kind]
        number = c.try_cast(target)
        failed = F.raise_error(F.concat(F.lit(f"{column} is not {kind}: "), c.cast("string"))).cast(target)
        return F.when(c.isNull() | number.isNotNull(), number).otherwise(failed)
    if kind == "str":
        return c.cast("string")
    if kind == "bool":
        return c != "" if text else c.cast("boolean")
    if kind == "datetime":
        return parse_timestamp(column) if text else c.cast("timestamp_ntz")
    warnings.warn(f"{column}: unknown type {kind!r}, column left as it is", stacklevel=2)
    return c


def cast_columns(df: DataFrame, recipe: Recipe) -> DataFrame:
    exprs = {c: cast_by_name(df, c, kind) for c, kind in recipe.casts.items()}
    for c in recipe.timestamps:
        exprs[c] = parse_timestamp(c)
    for c in recipe.doubles:
        exprs[c] = F.col(c).cast("double")
    for c, (p, s) in recipe.decimal_text.items():
        exprs[c] = decimal_from_text(c, p, s)
    for c in recipe.ints:
        exprs[c] = F.col(c).cast("int")
    for c in recipe.flatten:
        exprs[c] = flatten_line_breaks(c)
    return df.withColumns(exprs) if exprs else df


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename; names absent from the table are ignored."""
    present = {k: v for k, v in renames.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop columns; an absent name is an error rather than silently ignored."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"cannot drop absent columns: {absent}")
    return df.drop(*columns) if columns else df


def deduplicate(df: DataFrame, recipe: Recipe) -> DataFrame:
    if recipe.first_per_key:
        return first_row_per_key(df, recipe.first_per_key)
    if POSITION in df.columns:
        df = df.drop(POSITION)
    return drop_duplicate_rows(df)


def clean_table(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply ``recipe`` to a raw table as one lazy plan."""
    if recipe.needs_position and POSITION not in df.columns:
        raise ValueError(f"{recipe.table}: keeping the first row per key needs the {POSITION} column")
    out = deduplicate(df, recipe)
    out = drop_missing(out, recipe.required)
    out = cast_columns(out, recipe)
    out = rename_columns(out, recipe.renames)
    return drop_columns(out, recipe.drops)


def cleaning_audit(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Rows lost to deduplication and to missing values, as one row.

    Groups identical rows once (partial aggregation collapses copies before
    the shuffle) and counts everything from that grouping in a second,
    tiny aggregation.
    """
    if recipe.first_per_key:
        grouped = df.groupBy(*recipe.first_per_key).agg(F.count(F.lit(1)).alias("_n"))
        missing = F.lit(0)
    else:
        base = df.drop(POSITION) if POSITION in df.columns else df
        grouped = base.groupBy(*base.columns).agg(F.count(F.lit(1)).alias("_n"))
        missing = (
            F.when(missing_condition(base, recipe.required), 1).otherwise(0) if recipe.required else F.lit(0)
        )
    counted = grouped.agg(
        F.sum("_n").alias("rows_in"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(missing).alias("_missing"),
    )
    return counted.select(
        F.lit(recipe.table).alias("table_name"),
        F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("_distinct")).cast("bigint").alias("duplicates_removed"),
        F.coalesce(F.col("_missing"), F.lit(0)).cast("bigint").alias("missing_removed"),
        (F.col("_distinct") - F.coalesce(F.col("_missing"), F.lit(0))).cast("bigint").alias("rows_out"),
    )


def decimal_comma_text(df: DataFrame) -> DataFrame:
    """Render every column as text the way the cleaned CSV files store it:
    fractional numbers with a decimal comma, timestamps as
    ``yyyy-MM-dd HH:mm:ss`` and dates as ``yyyy-MM-dd``."""
    exprs = []
    for name, dtype in [(f.name, f.dataType) for f in df.schema.fields]:
        c = F.col(name)
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
            exprs.append(F.translate(c.cast("string"), ".", ",").alias(name))
        elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
            exprs.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(name))
        elif isinstance(dtype, T.DateType):
            exprs.append(F.date_format(c, "yyyy-MM-dd").alias(name))
        else:
            exprs.append(c.cast("string").alias(name))
    return df.select(*exprs)
