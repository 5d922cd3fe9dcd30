"""Multiplicative seasons, bands that widen with the trend's changes, and the choice of settings, on planted series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.operators import forecast
from bazaar.plans import forecasting

START = dt.date(2017, 1, 1)


def days(n: int) -> list[dt.date]:
    return [START + dt.timedelta(days=i) for i in range(n)]


@pytest.fixture(scope="module")
def growing(spark):
    """A growing trend times a strong weekly season."""
    rows = [(d, (100 + i) * (1 + 0.4 * math.sin(2 * math.pi * d.toordinal() / 7))) for i, d in enumerate(days(420))]
    return spark.createDataFrame(rows, "ds date, y double")


def test_multiplicative_series_is_recovered(growing):
    known = growing.where(F.col("ds") < "2018-01-15").withColumn("multiplicative", F.lit(True))
    pred = forecast.predict(growing, forecast.fit_forecast(known))
    rows = pred.collect()
    assert max(abs(r.yhat / r.y - 1) for r in rows) < 0.03
    assert all(r.additive_terms == 0 and r.yhat == pytest.approx(r.trend * (1 + r.yearly + r.weekly)) for r in rows)


def test_the_best_setting_is_found(growing):
    scores = forecasting.choose_settings(growing).collect()
    assert len(scores) == 4 and {r.n for r in scores} == {90}
    best = [r for r in scores if r.best]
    assert len(best) == 1 and best[0].multiplicative and best[0].rmse == min(r.rmse for r in scores)


def test_held_out_coverage_at_30_and_90_days(spark):
    rng, rows, length = np.random.default_rng(7), [], 500
    for series in range(40):
        slope = np.cumsum(rng.laplace(0, 0.08, length + 90) * (rng.random(length + 90) < 25 / length))
        trend = 200 + np.cumsum(slope)
        y = trend + 8 * np.sin(np.arange(length + 90) * 2 * np.pi / 7) + rng.normal(0, 6, length + 90)
        rows += [(series, d, float(v), i - length + 1) for i, (d, v) in enumerate(zip(days(length + 90), y))]
    table = spark.createDataFrame(rows, "series int, ds date, y double, step int")
    known = table.where("step <= 0").select("series", "ds", "y")
    pred = forecast.predict(table.select("series", "ds", "step"), forecast.fit_forecast(known, ["series"], max_sweeps=1000), ["series"])
    rows = forecast.intervals(pred, known, ["series"]).join(table, ["series", "ds", "step"])
    found = rows.agg(*(F.avg(F.when(c, F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int"))).alias(n) for n, c in (
        ("history", F.col("step") <= 0), ("month", F.col("step").between(1, 30)), ("quarter", F.col("step").between(61, 90))))).first()
    assert 0.75 < found.history < 0.85, found
    assert 0.65 < found.month < 0.92, found
    assert 0.65 < found.quarter < 0.95, found
