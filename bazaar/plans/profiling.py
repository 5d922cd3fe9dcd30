"""Data-quality profiles of the raw tables and distribution summaries of the
person features. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import profiling as pr
from bazaar.plans.marketplace import Marketplace
from bazaar.session import dataset_path
from bazaar.sources.store import write_parquet
from bazaar.sources.tables import RAW_TABLES

NUMERIC_PROFILE_TABLES = ("order_items", "order_payments", "products")
PERSON_NUMERIC_FEATURES = (
    "n_distinct_categories", "n_sellers", "n_items", "payment_value", "total_freight_value",
    "dow_sin", "dow_cos", "month_sin", "month_cos",
)


# Columns of the raw tables that point at a record of another: (table, column, parent table, its column).
TABLE_LINKS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def _each_raw(spark, data_dir, fn, tables=RAW_TABLES) -> DataFrame:
    mk = Marketplace(spark, data_dir)
    return pr._union([fn(name, mk.raw(name)) for name in tables])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of each raw table, one output row per column."""
    mk = Marketplace(spark, data_dir)
    return pr._union([pr.preview_rows(name, mk.raw(name, with_position=True)) for name in RAW_TABLES])


def check_table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link between raw tables: rows, nulls, and rows and keys without a parent.

    The rows without a parent are stored in a quarantine table for each link.
    """
    mk = Marketplace(spark, data_dir)
    reports = []
    for table, column, parent, parent_column in TABLE_LINKS:
        child = mk.raw(table)
        orphans = pr.orphan_rows(child, column, mk.raw(parent), parent_column)
        orphans = write_parquet(orphans, dataset_path(spark, data_dir, "quarantine", f"{table}-{column}"))
        keys = orphans.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        found = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphans"), F.count(F.lit(1)).alias("n_missing_keys"))
        rows = child.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(column).isNull()).alias("n_null"))
        reports.append(rows.join(found).select(  # one row each
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(parent).alias("parent_table"),
            "n_rows", "n_null", "n_orphans", "n_missing_keys",
        ))
    return pr._union(reports)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: declared type, rows and non-null values."""
    return _each_raw(spark, data_dir, pr.table_overview)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows and rows repeating an earlier row."""
    return _each_raw(spark, data_dir, pr.duplicate_count)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: null values and blank texts."""
    return _each_raw(spark, data_dir, pr.null_counts)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of missing order timestamps."""
    return pr.null_patterns(Marketplace(spark, data_dir).raw("shop_orders"))


def negative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values per numeric column of lines, payments and products."""
    return _each_raw(spark, data_dir, pr.negative_check, NUMERIC_PROFILE_TABLES)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric
    column of lines, payments and products, from one long table."""
    long = _each_raw(spark, data_dir, pr.numeric_long, NUMERIC_PROFILE_TABLES)
    return pr.describe_numeric(long)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer cities and states and product categories, as written."""
    mk = Marketplace(spark, data_dir)
    cust = mk.raw("customers")
    return pr._union([
        pr.distinct_values(cust, "customer_city"),
        pr.distinct_values(cust, "customer_state"),
        pr.distinct_values(mk.raw("products"), "product_category_name"),
    ])


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 equal-width bins of raw line prices, on plain and log10 scales."""
    price = Marketplace(spark, data_dir).raw("order_items").select(F.col("price").cast("double").alias("p"))
    price = price.where(F.col("p").isNotNull())
    long = price.select(
        F.explode(F.array(
            F.struct(F.lit("linear").alias("scale"), F.col("p").alias("x")),
            F.struct(F.lit("log10").alias("scale"), F.when(F.col("p") > 0, F.log10("p")).alias("x")),
        )).alias("_s")
    ).select("_s.*").where(F.col("x").isNotNull())
    return pr.equal_width_histogram(long, 50)


def _payment_value_by_label(spark, data_dir) -> DataFrame:
    mk = Marketplace(spark, data_dir)
    return mk.first_order_payment.join(mk.repeat_purchase_label, "customer_unique_id", "inner")


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of first-order payment value per repeat label."""
    return pr.gaussian_kde(_payment_value_by_label(spark, data_dir), "y_repeat_90d", "payment_value", 200)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of first-order payment value per repeat label."""
    feats = Marketplace(spark, data_dir).repeat_purchase_features
    return pr.box_stats(feats, "y_repeat_90d", "payment_value")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the nine numeric person features."""
    feats = Marketplace(spark, data_dir).repeat_purchase_features
    return pr.correlation_matrix(feats, list(PERSON_NUMERIC_FEATURES))
