"""Physical-plan checks on the fact-scale reports: no row-at-a-time Python,
no exchange into a single partition, scans read only the columns needed,
and the same answer under a different shuffle partitioning."""

from __future__ import annotations

import pytest

from bazaar.plans import customers, exploration, profiling, sales, warehouse
from tests.compare import rows_multiset

FACT_SCALE = [
    ("fact_sales", warehouse.fact_sales),
    ("daily_revenue", sales.daily_revenue),
    ("revenue_by_state_month", sales.revenue_by_state_month),
    ("seller_scorecard", sales.seller_scorecard),
    ("first_order_items", customers.first_order_items),
    ("repeat_purchase_label", customers.repeat_purchase_label),
    ("daily_item_sales", exploration.daily_item_sales),
    ("letter_values", exploration.letter_values),
    ("describe_numeric", profiling.describe_numeric),
]


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    qe.executedPlan()
    return qe.executedPlan().toString()


@pytest.mark.parametrize("name,job", FACT_SCALE, ids=[c[0] for c in FACT_SCALE])
def test_no_python_rows_and_no_single_partition(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.daily_revenue(spark, sf001))
    reviews_scans = [line for line in plan.splitlines() if "order_reviews" in line]
    assert not reviews_scans
    pay_scan = [line for line in plan.splitlines() if "FileScan" in line and "order_payments" in line]
    assert pay_scan and "review" not in pay_scan[0]


@pytest.mark.parametrize("name,job", FACT_SCALE[:6], ids=[c[0] for c in FACT_SCALE[:6]])
def test_same_answer_with_other_partitioning(spark, sf001, name, job):
    before = rows_multiset(job(spark, sf001).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_multiset(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
