"""Sales star schema: six dimensions and two facts built from cleaned tables.

Dimensions are ``select(...).distinct()`` projections; the facts are a
projection of payments and an inner join of order lines to orders. Natural
keys are kept; there is no history tracking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import sunday_week

ORDER_TIMESTAMPS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def dim_customer(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each customer id with person, city, state and its prefix's coordinates.

    ``geolocation`` must already hold one row per zip prefix (see
    ``first_row_per_key``), otherwise customers would repeat. The join is
    left, so a prefix without coordinates keeps null coordinates. One prefix
    can hold many customers; AQE splits such a skewed partition, or
    broadcasts the prefix table when its measured size allows.
    """
    geo = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    joined = customers.join(geo, customers["customer_zip_code_prefix"] == geo["_zip"], "left")
    return joined.select(
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "geolocation_lat",
        "geolocation_lng",
    ).distinct()


def dim_order(orders: DataFrame) -> DataFrame:
    """Distinct cleaned orders with the calendar date of purchase."""
    return orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        "order_status",
        *ORDER_TIMESTAMPS,
    ).distinct()


PRODUCT_MEASURES = (
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
)


def dim_products(products: DataFrame) -> DataFrame:
    """Distinct cleaned products; the two misspelt length headers get their
    proper names and measures become decimal(8,2) (a measure too large for
    that type becomes null instead of failing the job)."""
    return products.select(
        "product_id",
        "product_category_name",
        *[F.col(src).try_cast("decimal(8,2)").alias(dst) for src, dst in PRODUCT_MEASURES],
    ).distinct()


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct cleaned reviews without title and message."""
    return reviews.select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
    ).distinct()


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct seller id, city and state, text kept as written."""
    return sellers.select("seller_id", "seller_city", "seller_state").distinct()


def dim_time(orders: DataFrame) -> DataFrame:
    """One row per distinct purchase timestamp with calendar parts and the
    Sunday-based week number (not the ISO week)."""
    ts = F.col("full_date")
    return (
        orders.select(F.col("order_purchase_timestamp").alias("full_date"))
        .where(ts.isNotNull())
        .distinct()
        .select(
            "full_date",
            F.year(ts).alias("year"),
            F.month(ts).alias("month"),
            F.dayofmonth(ts).alias("day"),
            sunday_week(ts).alias("week"),
        )
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Every cleaned payment. Equal rows stay: the sequence number is dropped,
    so two equal payments of one order are two facts."""
    return payments.select(
        "order_id",
        "payment_type",
        "payment_installments",
        F.col("payment_value").cast("decimal(10,2)").alias("payment_value"),
    )


def fact_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per cleaned order line whose order survived cleaning.

    Both sides are large and keyed by ``order_id``; Spark shuffles each once
    on that key (sort-merge join) and the lines of one order are bounded.
    """
    o = orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("date"),
        "order_status",
        *ORDER_TIMESTAMPS,
    )
    i = items.select(
        "order_id",
        "product_id",
        "seller_id",
        F.col("price").cast("decimal(10,2)").alias("price"),
        F.col("freight_cost").cast("decimal(10,2)").alias("freight_value"),
    )
    return i.join(o, "order_id", "inner").select(
        "order_id",
        "customer_id",
        "product_id",
        "seller_id",
        "date",
        "price",
        "freight_value",
        "order_status",
        *ORDER_TIMESTAMPS,
    )


STAR_TABLES = (
    "dim_customer",
    "dim_order",
    "dim_products",
    "dim_reviews",
    "dim_sellers",
    "dim_time",
    "fact_payments",
    "fact_sales",
)

# Natural key of each dimension, checked for uniqueness when the star is stored.
DIMENSION_KEYS = {
    "dim_customer": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_time": ("full_date",),
}


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values held by more than one row (empty when the key is unique)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)
