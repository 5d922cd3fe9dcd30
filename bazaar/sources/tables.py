"""Reading the raw marketplace extracts.

Each table is a Parquet file or folder named after the table inside one data
folder. ``file order`` matters for two cleaning rules (first row per zip
prefix, first row per review id), so readers can attach each row's position
in the files as a sortable struct of file path and row index, taken from
Parquet's hidden ``_metadata`` column at scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight raw extracts, in the order reports list them.
RAW_TABLES = (
    "customers",
    "geolocation",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
)

POSITION = "_position"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """One raw table. With ``with_position`` a ``_position`` struct
    (file path, row index) records where each row sits in the files."""
    df = spark.read.parquet(table_path(data_dir, name))
    if with_position:
        df = df.withColumn(
            POSITION,
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All eight raw tables keyed by name (lazy; nothing is read yet)."""
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


# Column names and Spark types of the raw extracts, in file order.
RAW_SCHEMAS = {
    "customers": [
        ("customer_id", "string"), ("customer_unique_id", "string"), ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"), ("customer_state", "string"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "int"), ("geolocation_lat", "string"), ("geolocation_lng", "string"),
        ("geolocation_city", "string"), ("geolocation_state", "string"),
    ],
    "shop_orders": [
        ("order_id", "string"), ("customer_id", "string"), ("order_status", "string"),
        ("order_purchase_timestamp", "string"), ("order_approved_at", "string"),
        ("order_delivered_carrier_date", "string"), ("order_delivered_customer_date", "string"),
        ("order_estimated_delivery_date", "string"),
    ],
    "order_items": [
        ("order_id", "string"), ("order_item_id", "int"), ("product_id", "string"), ("seller_id", "string"),
        ("shipping_limit_date", "string"), ("price", "decimal(10,2)"), ("freight_value", "decimal(10,2)"),
    ],
    "order_payments": [
        ("order_id", "string"), ("payment_sequential", "int"), ("payment_type", "string"),
        ("payment_installments", "int"), ("payment_value", "decimal(10,2)"),
    ],
    "order_reviews": [
        ("review_id", "string"), ("order_id", "string"), ("review_score", "int"),
        ("review_comment_title", "string"), ("review_comment_message", "string"),
        ("review_creation_date", "string"), ("review_answer_timestamp", "string"),
    ],
    "products": [
        ("product_id", "string"), ("product_category_name", "string"), ("product_name_lenght", "double"),
        ("product_description_lenght", "double"), ("product_photos_qty", "double"), ("product_weight_g", "double"),
        ("product_length_cm", "double"), ("product_height_cm", "double"), ("product_width_cm", "double"),
    ],
    "sellers": [
        ("seller_id", "string"), ("seller_zip_code_prefix", "int"), ("seller_city", "string"),
        ("seller_state", "string"),
    ],
}
