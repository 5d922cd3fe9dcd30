"""Person-level reports: first orders, repeat labels, features and rates.
Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import customers
from bazaar.plans.marketplace import Marketplace
from bazaar.session import dataset_path
from bazaar.sources.store import write_csv, write_parquet


def orders_with_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned order with the person behind its customer id."""
    return Marketplace(spark, data_dir).orders_with_person


def first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's first order: time, order id and customer id."""
    return Marketplace(spark, data_dir).first_order


def first_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, freight, line, seller and category counts of each first order."""
    return Marketplace(spark, data_dir).first_order_items


def first_order_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main payment type, total paid and maximum installments of each first order."""
    return Marketplace(spark, data_dir).first_order_payment


def first_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and city recorded on each person's first order."""
    return Marketplace(spark, data_dir).first_order_customer


def repeat_purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when a person ordered again within 90 days after the first order."""
    return Marketplace(spark, data_dir).repeat_purchase_label


def repeat_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored feature row per person with a paid first order, kept as
    Parquet and as a plain CSV copy for tools outside Spark."""
    df = Marketplace(spark, data_dir).repeat_purchase_features
    stored = write_parquet(df, dataset_path(spark, data_dir, "features", "repeat_purchase"))
    write_csv(stored, dataset_path(spark, data_dir, "features", "repeat_purchase_csv"), dialect="plain")
    return stored


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per month of their first order."""
    return customers.new_customers_by_month(Marketplace(spark, data_dir).first_order)


def repeat_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate with a 95% interval per weekday of the first order."""
    mk = Marketplace(spark, data_dir)
    return customers.repeat_rate_by_weekday(mk.first_order, mk.repeat_purchase_label)


def repeat_rate_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate of the 15 most frequent first-order states."""
    mk = Marketplace(spark, data_dir)
    df = mk.first_order_customer.join(mk.repeat_purchase_label, "customer_unique_id", "inner")
    return customers.repeat_rate_top(df, "customer_state", 15)


def top_first_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most frequent categories of people's dearest first-order line."""
    return customers.top_first_order_categories(Marketplace(spark, data_dir).first_order_items, 15)


def repeat_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of people per repeat label."""
    return customers.value_shares(Marketplace(spark, data_dir).repeat_purchase_label, "y_repeat_90d")


def payment_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of people per main first-order payment type."""
    return customers.value_shares(Marketplace(spark, data_dir).first_order_payment, "payment_type", keep_null=True)


def repeat_rate_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate with a 95% interval per main first-order payment type."""
    mk = Marketplace(spark, data_dir)
    df = mk.first_order_payment.join(mk.repeat_purchase_label, "customer_unique_id", "inner")
    df = df.where(F.col("payment_type").isNotNull())
    return customers.mean_with_interval(df, "payment_type", "y_repeat_90d").select(
        "payment_type", "n", "repeat_rate", "ci_low", "ci_high"
    )


def repeat_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate with a 95% interval per calendar month of the first order, all years together."""
    mk = Marketplace(spark, data_dir)
    df = mk.first_order.where(F.col("t0_order_date").isNotNull()).join(mk.repeat_purchase_label, "customer_unique_id")
    df = df.withColumn("month", F.month("t0_order_date"))
    return customers.mean_with_interval(df, "month", "y_repeat_90d").select("month", "n", "repeat_rate", "ci_low", "ci_high")


def repeat_rate_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate of the 15 most frequent categories of people's dearest first-order line."""
    mk = Marketplace(spark, data_dir)
    df = mk.first_order_items.join(mk.repeat_purchase_label, "customer_unique_id")
    top = customers.repeat_rate_top(df, "top_category_by_priciest_item", 15)
    return top.withColumnRenamed("top_category_by_priciest_item", "category")


def first_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price plus freight of all lines of each person's first order; null if it has none."""
    mk = Marketplace(spark, data_dir)
    value = F.col("price").cast("decimal(10,2)") + F.col("freight_cost").cast("decimal(10,2)")
    lines = mk.clean("order_items").groupBy(F.col("order_id").alias("t0_order_id")).agg(F.sum(value).alias("v"))
    people = mk.first_order.select("customer_unique_id", "t0_order_id")
    return people.join(lines, "t0_order_id", "left").select("customer_unique_id", F.col("v").cast("decimal(20,2)").alias("first_gmv"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in each later month."""
    return customers.cohort_retention(Marketplace(spark, data_dir).orders_with_person)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how
    much they bought, to choose whom to write to."""
    mk = Marketplace(spark, data_dir)
    return customers.rfm_scores(mk.orders_with_person, mk.order_payment_totals)
