"""What one application stores, a later one finds."""

import uuid

import pytest

from bazaar.session import durable_path
from bazaar.sources.store import append_report, complete_version, latest_version, new_version


def test_path_does_not_depend_on_the_application(spark):
    assert spark.sparkContext.applicationId not in durable_path(spark, "/data/in", "x")
    assert durable_path(spark, "/data/in", "x") == durable_path(spark, "/data/in/", "x") != durable_path(spark, "/other/in", "x")


def test_only_whole_versions_are_found(spark, scratch):
    folder = f"{scratch}/{uuid.uuid4().hex}"
    with pytest.raises(FileNotFoundError):
        latest_version(spark, folder)
    first, second = new_version(folder), new_version(folder)
    spark.range(3).write.parquet(f"{first}/t")
    complete_version(spark, first)
    spark.range(4).write.parquet(f"{second}/t")
    assert spark.read.parquet(f"{latest_version(spark, folder)}/t").count() == 3
    complete_version(spark, second)
    assert spark.read.parquet(f"{latest_version(spark, folder)}/t").count() == 4


def test_a_report_takes_the_place_of_its_models_earlier_one(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"

    def report(model, **values):
        return spark.createDataFrame([(model, k, v) for k, v in values.items()], "model string, metric string, value double")

    append_report(spark, path, report("a", f1=0.1, n=5.0), "model")
    append_report(spark, path, report("b", f1=0.2), "model")
    stored = append_report(spark, path, report("a", f1=0.3), "model")
    assert {tuple(r) for r in stored.collect()} == {("a", "f1", 0.3), ("b", "f1", 0.2)}
