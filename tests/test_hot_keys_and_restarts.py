"""Groups that hold most of a table are shared by many tasks, and streaming jobs that
stop between storing rows and updating results recover when they are started again."""

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bazaar.functions.stats import exact_quantiles, join_groups
from bazaar.operators.sales import delivery_performance
from bazaar.operators.text import words
from bazaar.operators.sampling import hash_rank
from bazaar.streaming import jobs


@pytest.fixture
def no_broadcast(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_one_large_group_is_shared(spark, no_broadcast):
    rows = spark.range(8000).select(F.lit("big").alias("g"), F.col("id").cast("double").alias("v"))
    joined = join_groups(rows, rows.groupBy("g").agg(F.count("*").alias("n")), ["g"], F.col("v"))
    parts = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 8000
    assert len(parts) > 4 and max(p["count"] for p in parts) < 4000
    assert exact_quantiles(rows, "v", [0.5], by=["g"]).first()["quantile"] == 3999.5
    assert hash_rank(rows, ["g"], "v", 1).agg(F.count_distinct("rank"), F.max("rank")).first() == (8000, 7999)


def test_restart_after_a_stop_before_results(spark, scratch, monkeypatch):
    work = f"{scratch}/{uuid.uuid4().hex}"
    rows = [(i, f"o{i % 7}", f"2018-01-0{1 + i % 3} 1{i % 5}:20:00") for i in range(30)]
    source = spark.createDataFrame(rows, f"{jobs.ROW} long, order_id string, order_purchase_timestamp string")
    source.write.parquet(f"{work}/source")
    update = jobs.overwrite_partitions

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "overwrite_partitions", stop)
    with pytest.raises((PySparkException, RuntimeError)):
        jobs.stream_hourly_orders(spark, f"{work}/source", f"{work}/state", f"{work}/checkpoint", source.schema)
    monkeypatch.setattr(jobs, "overwrite_partitions", update)
    found = jobs.stream_hourly_orders(spark, f"{work}/source", f"{work}/state", f"{work}/checkpoint", source.schema)
    expected = {}
    for _, order, time in rows:
        expected.setdefault(time[:13], set()).add(order)
    assert {str(r.window_start)[:13]: r.n_orders for r in found.collect()} == {k: len(v) for k, v in expected.items()}


def test_delivery_days_count_from_the_purchase(spark):
    orders = spark.sql("""
        select 'a' order_id, 'c' customer_id, timestamp_ntz'2018-01-01 23:00:00' order_purchase_timestamp,
               timestamp_ntz'2018-01-02 01:00:00' order_delivered_customer_date, timestamp_ntz'2018-01-05 00:00:00' order_estimated_delivery_date
        union all
        select 'b', 'c', timestamp_ntz'2018-01-01 23:00:00', timestamp_ntz'2018-01-03 23:00:00', timestamp_ntz'2018-01-03 00:00:00'""")
    people = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    row = delivery_performance(orders, people).first()
    assert (row.month, row.n_orders, row.on_time_share, row.avg_delivery_days) == ("2018-01", 2, 0.5, 1.0)


def test_words_are_letters_digits_and_underscores(spark):
    row = spark.createDataFrame([("Olá_1 bom-dia é!",)], "t string").select(words("t")).first()
    assert row[0] == ["olá_1", "bom", "dia", "e"]
