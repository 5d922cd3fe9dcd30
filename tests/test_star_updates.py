"""A stored star schema that grows by deliveries of orders equals one built from all of them."""

import pytest
from pyspark.sql import functions as F

from bazaar.operators import warehouse
from bazaar.plans import star
from bazaar.plans.marketplace import Marketplace
from tests.compare import rows_multiset


def contents(tables) -> dict:
    names = {n: [c for c in tables.read(n).columns if c != star.MONTH] for n in warehouse.STAR_TABLES}
    return {n: rows_multiset(tables.read(n).select(columns).collect()) for n, columns in names.items()}


@pytest.fixture(scope="module")
def orders(spark, odd):
    return spark.read.parquet(f"{odd}/shop_orders.parquet")


@pytest.fixture(scope="module")
def grown(spark, odd, orders, scratch):
    """A star of the orders before 2018, to which all orders, old ones included, are delivered later."""
    early = orders.where("order_purchase_timestamp < '2018'")
    folder = f"{scratch}/star"
    return star.build(Marketplace(spark, odd, {"shop_orders": early}), folder), folder


def test_growth_equals_a_rebuild(spark, odd, grown, scratch):
    tables, folder = grown
    before = {r.table_name: r.row_count for r in star.row_counts(tables).collect()}

    # A load that stops half way is never read.
    new = star.with_month(Marketplace(spark, odd).clean("shop_orders"), "order_purchase_timestamp")
    tables.write(new, star.LOADED_ORDERS, tables.start(), star.MONTH)
    tables.write(warehouse.dim_order(new), "dim_order", tables.start())
    assert {r.table_name: r.row_count for r in star.row_counts(tables).collect()} == before

    # What another application finds is the same star.
    found = star.stored_star(spark, folder)
    load = star.add_orders(Marketplace(spark, odd), found)
    rebuilt = contents(star.build(Marketplace(spark, odd), f"{scratch}/whole-star"))
    assert contents(found) == rebuilt

    report = {r.table_name: r for r in star.growth(found, load).collect()}
    assert {n: r.rows_before for n, r in report.items()} == before
    assert all(r.rows_after == sum(rebuilt[n].values()) == r.rows_before + r.rows_added for n, r in report.items())
    assert {n for n, r in report.items() if r.rows_added} == {"dim_order", "dim_time", "fact_sales"}

    assert star.add_orders(Marketplace(spark, odd), found) is None
    assert contents(found) == rebuilt


def test_sales_are_pruned_by_month(grown):
    tables, _ = grown
    month = tables.read("fact_sales").where(F.col(star.MONTH) == "2017-05")
    assert "purchase_month" in month._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1]


def test_nothing_loaded(spark, scratch):
    with pytest.raises(FileNotFoundError):
        star.stored_star(spark, f"{scratch}/no-star")
