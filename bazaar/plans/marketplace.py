"""Lazy access to the tables of one marketplace data folder.

``Marketplace(spark, data_dir)`` hands out raw, cleaned and derived tables as
DataFrames. Nothing runs until an action; a table asked for twice is the
same DataFrame, so Spark can reuse its shuffle output inside one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bazaar.operators import cleaning, customers, sales, warehouse
from bazaar.sources.tables import read_table


class Marketplace:
    def __init__(self, spark: SparkSession, data_dir: str, given: dict[str, DataFrame] | None = None):
        """``given`` raw tables, such as a delivery of new orders, stand in for those of the folder."""
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.given = given or {}
        self._raw: dict = {}
        self._clean: dict = {}

    # -- raw and cleaned tables -------------------------------------------
    def raw(self, name: str, with_position: bool = False) -> DataFrame:
        if name in self.given:
            return self.given[name]
        key = (name, with_position)
        if key not in self._raw:
            self._raw[key] = read_table(self.spark, self.data_dir, name, with_position=with_position)
        return self._raw[key]

    def clean(self, name: str) -> DataFrame:
        """A raw table cleaned by its recipe."""
        if name not in self._clean:
            recipe = cleaning.RECIPES[name]
            self._clean[name] = cleaning.clean_table(self.raw(name, recipe.needs_position), recipe)
        return self._clean[name]

    # -- star schema --------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.clean("customers"), self.clean("geolocation"))

    @cached_property
    def dim_order(self) -> DataFrame:
        return warehouse.dim_order(self.clean("shop_orders"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return warehouse.dim_products(self.clean("products"))

    @cached_property
    def dim_reviews(self) -> DataFrame:
        return warehouse.dim_reviews(self.clean("order_reviews"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return warehouse.dim_sellers(self.clean("sellers"))

    @cached_property
    def dim_time(self) -> DataFrame:
        return warehouse.dim_time(self.clean("shop_orders"))

    @cached_property
    def fact_payments(self) -> DataFrame:
        return warehouse.fact_payments(self.clean("order_payments"))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return warehouse.fact_sales(self.clean("order_items"), self.clean("shop_orders"))

    def star_table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- revenue ------------------------------------------------------------
    @cached_property
    def order_payment_totals(self) -> DataFrame:
        return sales.order_payment_totals(self.fact_payments)

    @cached_property
    def order_revenue(self) -> DataFrame:
        return sales.order_revenue(self.dim_order, self.order_payment_totals)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return sales.daily_revenue(self.order_revenue)

    # -- people ---------------------------------------------------------------
    @cached_property
    def orders_with_person(self) -> DataFrame:
        return customers.orders_with_person(self.clean("shop_orders"), self.clean("customers"))

    @cached_property
    def first_order(self) -> DataFrame:
        return customers.first_order(self.orders_with_person)

    @cached_property
    def first_order_items(self) -> DataFrame:
        return customers.first_order_items(self.first_order, self.clean("order_items"), self.clean("products"))

    @cached_property
    def first_order_payment(self) -> DataFrame:
        return customers.first_order_payment(self.first_order, self.clean("order_payments"))

    @cached_property
    def first_order_customer(self) -> DataFrame:
        return customers.first_order_customer(self.first_order, self.clean("customers"))

    @cached_property
    def repeat_purchase_label(self) -> DataFrame:
        return customers.repeat_purchase_label(self.first_order, self.orders_with_person)

    @cached_property
    def repeat_purchase_features(self) -> DataFrame:
        return customers.repeat_purchase_features(
            self.first_order,
            self.first_order_items,
            self.first_order_payment,
            self.first_order_customer,
            self.repeat_purchase_label,
        )
