"""Exploration reports over the raw tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import exploration as ex
from bazaar.operators.customers import rank_rows
from bazaar.plans.marketplace import Marketplace

WIDE_INPUTS = ("shop_orders", "order_items", "order_payments", "order_reviews", "customers", "sellers", "products")


def _raw(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    mk = Marketplace(spark, data_dir)
    return [mk.raw(n) for n in WIDE_INPUTS]


def _lines(spark: SparkSession, data_dir: str) -> ex.WideLines:
    return ex.WideLines(*_raw(spark, data_dir))


def wide_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with lines, payments, reviews, customer, seller and product."""
    return ex.wide_orders(*_raw(spark, data_dir))


def daily_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item prices summed per purchase day over the exploration join."""
    return ex.daily_item_sales(_lines(spark, data_dir).lines())


def iqr_daily_sales_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose item sales are within the upper interquartile fence."""
    return ex.iqr_upper_filter(daily_item_sales(spark, data_dir), "daily_sales")


def reviews_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rows per review score."""
    return ex.reviews_by_score(_lines(spark, data_dir).review_lines())


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rows per weekday of purchase, Monday first."""
    return ex.orders_by_weekday(_lines(spark, data_dir).lines())


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rows per purchase hour."""
    return ex.orders_by_hour(_lines(spark, data_dir).lines())


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration rows per purchase month, in order."""
    return ex.orders_by_month(_lines(spark, data_dir).lines()).orderBy("month")


def avg_price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line price per purchase month over the exploration join."""
    return ex.avg_price_by_month(_lines(spark, data_dir).lines())


def avg_delivery_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole delivery days per purchase month."""
    return ex.avg_delivery_by_month(_lines(spark, data_dir).lines())


def avg_delivery_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole delivery days per review score."""
    return ex.avg_delivery_by_score(_lines(spark, data_dir).review_lines())


def avg_answer_time_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole days from review creation to answer, per review score."""
    return ex.avg_answer_time_by_score(_lines(spark, data_dir).review_lines())


def top_categories_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest summed line price."""
    top = ex.top_categories_by_sales(_lines(spark, data_dir).product_lines(), 10)
    return rank_rows(top, F.desc("sales"), F.asc("product_category_name")).select(
        "rank", "product_category_name", "sales"
    )


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-value price quantiles per review score."""
    return ex.letter_values(_lines(spark, data_dir).review_lines())


def item_cost_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-value quantiles of price per product category and of freight per review score."""
    return ex.item_cost_letter_values(_lines(spark, data_dir))
