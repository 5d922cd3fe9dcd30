"""Revenue reports over a raw data folder. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.columns import month_key, parse_timestamp, whole_days_between
from bazaar.operators import sales
from bazaar.plans.marketplace import Marketplace


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total paid per order, including orders unknown to the order table."""
    return Marketplace(spark, data_dir).order_payment_totals


def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders with purchase date and total paid."""
    return Marketplace(spark, data_dir).order_revenue


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per purchase day, sorted by day."""
    return Marketplace(spark, data_dir).daily_revenue.orderBy("order_date")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month end, empty months as zero."""
    return sales.monthly_revenue(Marketplace(spark, data_dir).daily_revenue)


def revenue_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and average order value per customer state and month."""
    mk = Marketplace(spark, data_dir)
    return sales.revenue_by_state_month(mk.order_revenue, mk.dim_customer)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: lines, orders, sales, freight, delivery, lateness, score."""
    mk = Marketplace(spark, data_dir)
    return sales.seller_scorecard(mk.fact_sales, mk.clean("shop_orders"), mk.dim_reviews)


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five days with the highest revenue."""
    return sales.top_revenue_days(Marketplace(spark, data_dir).daily_revenue, 5)


def approx_distinct_buyers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct people buying per purchase month (HyperLogLog++,
    0.5% standard error, so a month strays by 5% practically never), with the exact number of orders. The sketch is a
    fixed-size aggregate buffer, so it scales to any number of buyers."""
    owp = Marketplace(spark, data_dir).orders_with_person
    return (
        owp.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_key("order_purchase_timestamp").alias("month"))
        .agg(
            F.approx_count_distinct("customer_unique_id", 0.005).cast("bigint").alias("buyers"),
            F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        )
    )


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles per product category over all sales
    lines. ``percentile_approx`` keeps a bounded sketch per group (accuracy
    1000 gives rank error within n/1000), so a category holding a large
    share of sales costs no more memory than a small one."""
    mk = Marketplace(spark, data_dir)
    cats = mk.dim_products.select("product_id", "product_category_name")
    lines = mk.fact_sales.select("product_id", "price").join(cats, "product_id", "left")
    lines = lines.withColumn("category", F.coalesce("product_category_name", F.lit("UNKNOWN")))
    qs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    agg = lines.groupBy("category").agg(
        F.percentile_approx("price", qs, 1000).alias("values"), F.count(F.lit(1)).cast("bigint").alias("n")
    )
    return agg.select(
        "category",
        F.posexplode("values").alias("i", "value"),
        "n",
    ).select(
        "category",
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("value").cast("decimal(10,2)").alias("value"),
        "n",
    )


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state and purchase month: delivered orders, the share
    delivered by the estimated date, and mean whole delivery days. Orders
    without both a delivery and an estimated date are left out; orders
    without a customer record form a null-state group."""
    mk = Marketplace(spark, data_dir)
    return sales.delivery_performance(mk.clean("shop_orders"), mk.dim_customer)


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue, lines and distinct orders per product category
    ('UNKNOWN' when the product is not in the product dimension) and
    purchase month, from the sales fact."""
    mk = Marketplace(spark, data_dir)
    return sales.revenue_by_category_month(mk.fact_sales, mk.dim_products)


def seller_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month: lines, revenue without freight, and the share
    of its delivered orders that came later than estimated."""
    mk = Marketplace(spark, data_dir)
    keys = ["seller_id", "month"]
    lines = mk.fact_sales.where(F.col("date").isNotNull()).withColumn("month", month_key("date"))
    totals = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sum("price").cast("decimal(20,2)").alias("revenue")
    )
    times = ["order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = lines.select(*keys, "order_id", *times).dropna(subset=times).distinct()
    late = orders.groupBy(*keys).agg(F.avg((F.col(times[0]) > F.col(times[1])).cast("double")).alias("late_share"))
    same = F.col("t.seller_id").eqNullSafe(F.col("l.seller_id")) & (F.col("t.month") == F.col("l.month"))
    return totals.alias("t").join(late.alias("l"), same, "left").select("t.seller_id", "t.month", "n_lines", "revenue", "late_share")


def review_response_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean whole days from review to answer, for every seller of the reviewed order."""
    mk = Marketplace(spark, data_dir)
    reviews = mk.raw("order_reviews").select(
        "review_id", "order_id", parse_timestamp("review_creation_date").alias("asked"),
        parse_timestamp("review_answer_timestamp").alias("answered"),
    ).dropna(subset=["asked", "answered"]).distinct()
    sellers = mk.raw("order_items").select("order_id", "seller_id").distinct()
    days = whole_days_between("asked", "answered").cast("double")
    return reviews.join(sellers, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reviews"), F.avg(days).alias("avg_answer_days")
    )


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders for which more or less was paid than their lines cost."""
    mk = Marketplace(spark, data_dir)
    return sales.reconcile_payments(mk.raw("order_items"), mk.raw("order_payments"))


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories found in the same order, and how much oftener than by chance."""
    mk = Marketplace(spark, data_dir)
    return sales.categories_bought_together(mk.fact_sales, mk.clean("products"))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight, delivery days and share of late lines for each 100 km between
    seller and customer, to see where shipping costs most and takes longest."""
    mk = Marketplace(spark, data_dir)
    geolocation = mk.clean("geolocation")
    buyers = sales.positions(mk.clean("customers"), "customer_id", "customer_zip_code_prefix", geolocation)
    sellers = sales.positions(mk.clean("sellers"), "seller_id", "seller_zip_code_prefix", geolocation)
    return sales.delivery_by_distance(mk.clean("order_items"), mk.clean("shop_orders"), buyers, sellers)
