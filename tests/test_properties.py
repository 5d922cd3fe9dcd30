"""Properties and brute-force comparisons for the operators whose output is
not a fixed relational answer: ranking, splitting, top-k, curves, nearest
neighbours, oversampling, forecasting, token encoding and storage."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from bazaar.operators import forecast, sampling, text
from bazaar.session import checkpoint_root
from bazaar.sources.store import merge_new_keys, read_csv, write_csv


def _ids(n, prefix="id"):
    return [f"{prefix}{i:05d}" for i in range(n)]


def test_hash_rank_matches_sort_and_split_sizes(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([0, 0, 0, 1])) for i in _ids(500)]
    df = spark.createDataFrame(rows, "id string, y int")
    ranked = {r.id: r.rank for r in sampling.hash_rank(df, ["y"], "id", 42).collect()}
    hashes = {r.id: r.h for r in df.select("id", "y", sampling.seeded_hash(42, "id").alias("h")).collect()}
    for label in (0, 1):
        ids = [i for i, y in rows if y == label]
        expected = sorted(ids, key=lambda i: (hashes[i] & 0xFFFFFFFFFFFFFFFF, i))
        assert [ranked[i] for i in expected] == list(range(len(ids)))
    split = sampling.stratified_split(df, "y", "id", 42)
    again = sampling.stratified_split(df.repartition(7), "y", "id", 42)
    a = {r.id: r.split for r in split.collect()}
    assert a == {r.id: r.split for r in again.collect()}
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        got = [a[i] for i, y in rows if y == label]
        assert got.count("train") == math.floor(0.8 * n + 0.5)
        assert got.count("validation") == math.floor(0.1 * n + 0.5)


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("ab"), f"w{rnd.randint(0, 60)}", rnd.randint(1, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, w string, n int").groupBy("g", "w").agg(F.sum("n").alias("n"))
    got = {(r.g, r.rank): r.w for r in sampling.top_k_per_group(df, ["g"], [F.desc("n"), F.asc("w")], 5, "w").collect()}
    local = {}
    for r in df.collect():
        local.setdefault(r.g, []).append((-r.n, r.w))
    for g, items in local.items():
        for rank, (_, w) in enumerate(sorted(items)[:5], start=1):
            assert got[(g, rank)] == w


def _checkpoint(df):
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def test_forecast_recovers_planted_series_for_many_keys(spark):
    start = dt.date(2017, 1, 1)
    rows = []
    for key, slope in (("a", 2.0), ("b", -1.0)):
        for i in range(400):
            d = start + dt.timedelta(days=i)
            y = 100 + slope * i / 10 + 5 * math.sin(2 * math.pi * d.toordinal() / 7)
            rows.append((key, d, y))
    series = spark.createDataFrame(rows, "series_key string, ds date, y double")
    keys = ["series_key"]
    coefs = forecast.fit_forecast(series, keys)
    dates = forecast.future_dates(series, keys, periods=30)
    pred = forecast.intervals(forecast.predict(dates, coefs, keys), series, keys)
    fitted = pred.where(~F.col("is_future")).join(series.withColumnRenamed("y", "actual"), keys + ["ds"])
    err = fitted.groupBy("series_key").agg(F.max(F.abs(F.col("actual") - F.col("yhat"))).alias("e")).collect()
    assert all(r.e < 1.5 for r in err)
    parts = pred.select(F.max(F.abs(F.col("yhat") - F.col("trend") - F.col("yearly") - F.col("weekly")))).first()[0]
    assert parts < 1e-9
    assert pred.where((F.col("yhat_lower") > F.col("yhat")) | (F.col("yhat_upper") < F.col("yhat"))).count() == 0
    fut = [r for r in pred.where("is_future and series_key = 'a'").orderBy("step").collect()]
    widths = [r.yhat_upper - r.yhat_lower for r in fut]
    assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))


def test_fit_reaches_a_stationary_point():
    rng = np.random.default_rng(6)
    n, c = 300, 10
    t = np.linspace(0, 1, n)
    s = t[np.linspace(0, int(0.8 * n) - 1, c + 1).round().astype(int)[1:]]
    X = np.column_stack([t, np.ones(n), np.maximum(t[:, None] - s[None, :], 0), rng.normal(size=(n, 26)) * 0.1])
    y = 0.5 * t + 0.2 + rng.normal(0, 0.05, n)
    theta, sigma = forecast.fit_penalised(X, y, c)
    G, b = X.T @ X, X.T @ y
    base = forecast.log_posterior(theta, sigma, G, b, y @ y, n, c)
    for j in range(len(theta)):
        for step in (1e-4, -1e-4):
            th = theta.copy()
            th[j] += step
            assert forecast.log_posterior(th, sigma, G, b, y @ y, n, c) <= base + 1e-9
    for f in (0.99, 1.01):
        assert forecast.log_posterior(theta, sigma * f, G, b, y @ y, n, c) <= base + 1e-9


def test_token_arrays(spark):
    # Made-up review texts for the test.
    norm = spark.createDataFrame([("a", "Ótimo produto, chegou rápido!", 2), ("b", " ".join(["palavra"] * 300), 0),
                                  ("c", "Ótimo produto, chegou rápido!", 2)], "review_id string, text string, label int")
    rows = {r.review_id: r for r in text.encode_tokens(norm, 128).collect()}
    for r in rows.values():
        assert len(r.input_ids) == 128 and len(r.attention_mask) == 128
        m = sum(r.attention_mask)
        assert r.attention_mask == [1] * m + [0] * (128 - m)
        assert r.input_ids[0] == text.START_ID and r.input_ids[m - 1] == text.END_ID
        assert all(x == text.PAD_ID for x in r.input_ids[m:])
    assert sum(rows["b"].attention_mask) == 128
    assert rows["a"].input_ids == rows["c"].input_ids


@pytest.mark.parametrize("dialect", ["quoted", "quoted_semicolon", "escaped"])
def test_csv_dialects_round_trip(spark, scratch, dialect):
    # Made-up text with every awkward character for the test.
    rows = [("a\"b;c,d", dt.datetime(2017, 1, 1, 10, 0, 0)), ("", None), (None, None), ("linha\nnova\r\n", None),
            ("barra\\invertida\\", None), ("ação ☺", None)]
    df = spark.createDataFrame(rows, "s string, t timestamp_ntz")
    path = f"{scratch}/csv-{dialect}"
    write_csv(df, path, dialect)
    back = read_csv(spark, path, df.schema, dialect)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_keyed_merge_never_replaces(spark, scratch):
    path = f"{scratch}/keyed"
    first = spark.createDataFrame([("k1", "old"), ("k2", "old")], "k string, v string")
    merge_new_keys(spark, path, first, "k")
    later = spark.createDataFrame([("k1", "new"), ("k3", "new")], "k string, v string")
    merge_new_keys(spark, path, later, "k")
    out = merge_new_keys(spark, path, later, "k")
    assert sorted(map(tuple, out.collect())) == [("k1", "old"), ("k2", "old"), ("k3", "new")]


def test_recipe_casts_by_name(spark):
    from bazaar.operators.cleaning import Recipe, clean_table

    df = spark.createDataFrame([("1", 0.0, "x"), ("2", 2.5, ""), (None, None, None)], "a string, b double, c string")
    cleaned = clean_table(df, Recipe("t", casts={"a": "int", "b": "bool", "c": "bool"}))
    assert set(map(tuple, cleaned.collect())) == {(1, False, True), (2, True, False), (None, None, None)}
    with pytest.warns(UserWarning, match="unknown type"):
        assert clean_table(df, Recipe("t", casts={"b": "complex"})).schema["b"].dataType.simpleString() == "double"
    with pytest.raises(Exception, match="c is not float: x"):
        clean_table(df, Recipe("t", casts={"c": "float"})).collect()
    with pytest.raises(ValueError, match="absent"):
        clean_table(df, Recipe("t", drops=("d",)))


def test_orphans_are_set_aside(spark, odd):
    from bazaar.plans import profiling
    from bazaar.session import dataset_path

    for row in profiling.check_table_links(spark, odd).collect():
        stored = spark.read.parquet(dataset_path(spark, odd, "quarantine", f"{row.table_name}-{row.column_name}"))
        assert stored.count() == row.n_orphans
