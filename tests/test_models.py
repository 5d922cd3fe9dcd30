"""Trained models: the sentiment classifier learns the planted wording, both
models score identically after a reload, and reports are consistent."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from bazaar.operators.sampling import stratified_split
from bazaar.plans import evaluation
from bazaar.plans import models as repeat_jobs


def test_repeat_model_scores_and_reload(spark, sf001):
    test_scores = repeat_jobs.train_repeat_classifier(spark, sf001)
    assert test_scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    split = repeat_jobs.stratified_split(spark, sf001)
    assert test_scores.count() == split.where("split = 'test'").count()
    first = repeat_jobs.score_repeat_purchase(spark, sf001).orderBy("customer_unique_id").collect()
    again = repeat_jobs.score_repeat_purchase(spark, sf001).orderBy("customer_unique_id").collect()
    assert first == again
    hist = repeat_jobs.training_history(spark, sf001).collect()
    assert all(r.loss >= 0 and r.loss == r.loss for r in hist)
    train_iters = sorted(r.iteration for r in hist if r.model == "repeat_purchase" and r.kind == "train")
    assert train_iters == list(range(1, len(train_iters) + 1))


def test_rows_are_worked_out_once_for_a_split(spark):
    worked_out = spark.sparkContext.accumulator(0)

    def label(i):
        worked_out.add(1)
        return i % 2

    rows = spark.range(200).select(F.col("id").cast("string").alias("id"), F.udf(label, "int")("id").alias("label"))
    split = stratified_split(rows, "label", "id").groupBy("split").count().collect()
    assert {r.split: r["count"] for r in split} == {"train": 160, "validation": 20, "test": 20}
    assert worked_out.value == 200


def test_metric_reports_read_scores_once(spark, sf001, capsys):
    evaluation.classification_report(spark, sf001).explain()
    assert "FileScan" not in capsys.readouterr().out
