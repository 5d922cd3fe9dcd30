"""Cleaning, loading and star-schema jobs over a raw data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
store tables write them under the session's output root, in a folder per
input folder (see ``bazaar.session.dataset_path``), and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.columns import decimal_from_text, parse_timestamp
from bazaar.operators import cleaning, warehouse
from bazaar.plans.marketplace import Marketplace
from bazaar.session import dataset_path
from bazaar.sources.store import read_csv, write_csv, write_parquet
from bazaar.sources.tables import RAW_TABLES

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def _store_clean(spark: SparkSession, data_dir: str, name: str, folder: str = "cleaned") -> DataFrame:
    df = Marketplace(spark, data_dir).clean(name)
    return write_parquet(df, dataset_path(spark, data_dir, folder, name))


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders that reached the carrier and the customer, with parsed
    timestamps; stored as the cleaned orders table."""
    return _store_clean(spark, data_dir, "shop_orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines, money as doubles, limit date parsed, two columns
    renamed; stored as the cleaned lines table."""
    return _store_clean(spark, data_dir, "order_items")


def clean_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments, value as double, sequence renamed; stored."""
    return _store_clean(spark, data_dir, "order_payments")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products with category, name, description and photo measures."""
    return _store_clean(spark, data_dir, "products")


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First row per zip prefix in file order, coordinates as exact decimals."""
    return _store_clean(spark, data_dir, "geolocation")


def _write_review_outputs(spark: SparkSession, data_dir: str, stored: DataFrame, folder: str) -> None:
    """Reviews with text as fully quoted CSV, and a text-free table."""
    write_csv(stored, dataset_path(spark, data_dir, folder, "order_reviews_text_csv"), dialect="quoted")
    write_parquet(stored.drop(*REVIEW_TEXT_COLUMNS), dataset_path(spark, data_dir, folder, "order_reviews_no_text"))


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews with id, score, both dates and a message; messages on
    one line. Written twice: with text as quoted CSV, and without text."""
    stored = _store_clean(spark, data_dir, "order_reviews")
    _write_review_outputs(spark, data_dir, stored, "cleaned")
    return stored


# The line items as a reader of freight charges wants them.
FREIGHT_RECIPE = cleaning.Recipe(
    "order_items",
    required=("shipping_limit_date",),
    casts={"order_item_id": "str", "price": "float", "freight_value": "bool", "shipping_limit_date": "datetime"},
    renames={"freight_value": "has_freight"},
    drops=("product_id",),
)


def clean_by_custom_recipe(spark: SparkSession, data_dir: str, recipe: cleaning.Recipe = FREIGHT_RECIPE) -> DataFrame:
    """A raw table cleaned by a recipe of the user's own."""
    df = Marketplace(spark, data_dir).raw(recipe.table, recipe.needs_position)
    return cleaning.clean_table(df, recipe)


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all eight raw tables, store them, and report rows removed per step.

    Each cleaned table is written once as typed Parquet; the
    semicolon/decimal-comma text copy and the review outputs are made from
    that stored table. The report comes from one grouping of identical raw
    rows per table, a plain aggregation whose result does not change when
    tasks or stages are retried.
    """
    mk = Marketplace(spark, data_dir)
    for name in RAW_TABLES:
        stored = write_parquet(mk.clean(name), dataset_path(spark, data_dir, "cleaned", name))
        text_copy = stored.drop(*REVIEW_TEXT_COLUMNS) if name == "order_reviews" else stored
        write_csv(cleaning.decimal_comma_text(text_copy), dataset_path(spark, data_dir, "cleaned_text", name), "decimal_comma")
        if name == "order_reviews":
            _write_review_outputs(spark, data_dir, stored, "cleaned")
    return cleaning_audit(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed as duplicates, removed as missing, and out, per raw
    table, computed without writing anything."""
    mk = Marketplace(spark, data_dir)
    parts = [
        cleaning.cleaning_audit(mk.raw(n, cleaning.RECIPES[n].needs_position), cleaning.RECIPES[n])
        for n in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Warehouse schemas the cleaned text files are loaded into, bound by column
# position. Names are the original extract names (with the product length
# headers spelt correctly).
WAREHOUSE_SCHEMAS = {
    "customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
    "customer_city string, customer_state string",
    "geolocation": "geolocation_zip_code_prefix int, geolocation_lat decimal(33,30), "
    "geolocation_lng decimal(33,30), geolocation_city string, geolocation_state string",
    "shop_orders": "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz",
    "order_items": "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2)",
    "order_payments": "order_id string, payment_sequential int, payment_type string, "
    "payment_installments int, payment_value decimal(10,2)",
    "order_reviews": "review_id string, order_id string, review_score int, "
    "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz",
    "products": "product_id string, product_category_name string, product_name_length decimal(8,2), "
    "product_description_length decimal(8,2), product_photos_qty decimal(8,2), "
    "product_weight_g decimal(8,2), product_length_cm decimal(8,2), product_height_cm decimal(8,2), "
    "product_width_cm decimal(8,2)",
    "sellers": "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
}


def load_typed_text(df: DataFrame, schema: str) -> DataFrame:
    """Bind text columns by position to ``schema``: blank text becomes null,
    numbers accept a comma or point decimal mark, timestamps parse strictly."""
    target = T._parse_datatype_string(schema)
    if len(df.columns) != len(target.fields):
        raise ValueError(f"expected {len(target.fields)} columns, found {len(df.columns)}")
    exprs = []
    for src, f in zip(df.columns, target.fields):
        text = F.when(F.trim(F.col(src)) != "", F.col(src))
        dt = f.dataType
        if isinstance(dt, T.DecimalType):
            e = decimal_from_text(text, dt.precision, dt.scale)
        elif isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
            e = parse_timestamp(text)
        elif isinstance(dt, T.StringType):
            e = text
        else:
            e = F.translate(F.trim(text), ",", ".").try_cast(dt)
        exprs.append(e.alias(f.name))
    return df.select(*exprs)


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned semicolon/decimal-comma text of every table into its
    fixed warehouse schema and report rows loaded per table.

    The cleaned text is produced first (as the cleaning job does), then read
    back as all-text columns and typed by position.
    """
    clean_raw_tables(spark, data_dir)
    rows = []
    for name in RAW_TABLES:
        text_schema = None
        raw = read_csv(spark, dataset_path(spark, data_dir, "cleaned_text", name), text_schema, "decimal_comma")
        raw = raw.select(*[F.col(c).cast("string") for c in raw.columns])
        typed = load_typed_text(raw, WAREHOUSE_SCHEMAS[name])
        stored = write_parquet(typed, dataset_path(spark, data_dir, "warehouse", name))
        rows.append(stored.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows_loaded")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# -- star schema --------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id with person, city, state and zip-prefix coordinates."""
    return Marketplace(spark, data_dir).dim_customer


def dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with purchase date, status and four later timestamps."""
    return Marketplace(spark, data_dir).dim_order


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned products with category and seven decimal measures."""
    return Marketplace(spark, data_dir).dim_products


def dim_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned reviews without title and message."""
    return Marketplace(spark, data_dir).dim_reviews


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seller id, city and state."""
    return Marketplace(spark, data_dir).dim_sellers


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct purchase timestamp with calendar parts."""
    return Marketplace(spark, data_dir).dim_time


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned payment with order, type, installments and value."""
    return Marketplace(spark, data_dir).fact_payments


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned order line with keys, date, money and status."""
    return Marketplace(spark, data_dir).fact_sales


def register_star_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the eight star tables as temporary views named after them, so
    ``spark.sql`` can query the star schema directly."""
    mk = Marketplace(spark, data_dir)
    for name in warehouse.STAR_TABLES:
        mk.star_table(name).createOrReplaceTempView(name)
    return list(warehouse.STAR_TABLES)


def export_star_schema_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each star table as a header plus fully quoted ``;``-separated
    rows, read it back with the table's schema and count rows that differ.

    The comparison is a multiset difference: both sides are grouped by all
    columns with counts (partial aggregation), then full-outer-joined with a
    null-safe key, so equal rows pair up without collecting anything.
    """
    mk = Marketplace(spark, data_dir)
    parts = []
    for name in warehouse.STAR_TABLES:
        df = write_parquet(mk.star_table(name), dataset_path(spark, data_dir, "star_export_src", name))
        path = dataset_path(spark, data_dir, "star_csv", name)
        write_csv(df, path, dialect="quoted_semicolon")
        back = read_csv(spark, path, df.schema, dialect="quoted_semicolon")
        parts.append(
            multiset_mismatch(df, back).select(
                F.lit(name).alias("table_name"), F.col("rows_written"), F.col("mismatched_rows")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def multiset_mismatch(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``left`` and the number of rows in either multiset
    that the other lacks."""
    cols = left.columns
    a = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    b = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    joined = a.join(b, cond, "full_outer")
    diff = F.abs(F.coalesce(F.col("_na"), F.lit(0)) - F.coalesce(F.col("_nb"), F.lit(0)))
    return joined.agg(
        F.coalesce(F.sum("_na"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum(diff), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    )
