"""Revenue forecasting jobs. Each takes ``(spark, data_dir)``.

The revenue series and fitted coefficients are stored as tables as soon as
they are built; later steps read the stored tables, which cuts the lineage
and keeps the quantile, fit and prediction plans from recomputing the
revenue aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.operators import evaluation as ev
from bazaar.operators import forecast as fc
from bazaar.plans.marketplace import Marketplace
from bazaar.plans.text import metrics_path, write_model_report
from bazaar.session import checkpoint_root, dataset_path, durable_path
from bazaar.sources.store import complete_version, new_version, write_csv, write_parquet

HORIZONS = (30, 60, 90)
HOLDOUT_ROWS = 30
#: Settings are judged by forecasts that begin before the last so many rows.
CUTOFFS = (90, 60, 30)
CHANGEPOINT_PRIORS = (0.05, 0.3)
#: Sweeps of a fit that is only compared with others.
TRIAL_SWEEPS = 2_000
FORECAST_MODEL = "forecast"


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue series, computed once and checkpointed for the steps that
    read it several times."""
    return _checkpoint(fc.revenue_series(Marketplace(spark, data_dir).daily_revenue))


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue without spike days, cut to the modelling window; stored."""
    daily = Marketplace(spark, data_dir).daily_revenue
    return write_parquet(fc.revenue_series(daily), dataset_path(spark, data_dir, "revenue_series"))


def revenue_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of the revenue series (null for the first
    six rows). The window runs over one daily series, whose length is
    bounded by the calendar."""
    s = _series(spark, data_dir)
    w = Window.orderBy("ds").rowsBetween(-6, 0)
    return s.select("ds", "y", F.when(F.count("y").over(w) == 7, F.avg("y").over(w)).alias("ma7"))


def forecast_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 30 rows of the series are 'test', the rest 'train'."""
    return fc.holdout_split(_series(spark, data_dir), test_rows=HOLDOUT_ROWS)


def future_dates(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """History dates plus the next ``periods`` days."""
    return fc.future_dates(_series(spark, data_dir), periods=periods)


def forecast_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled time, changepoint ramps and Fourier terms per series row."""
    return fc.forecast_basis(_series(spark, data_dir))


def _fit(spark, data_dir, series: DataFrame, name: str | None = None) -> DataFrame:
    """Coefficients of ``series``; stored under ``name`` when given, else
    checkpointed."""
    coefs = fc.fit_forecast(series)
    if name is None:
        return _checkpoint(coefs)
    return write_parquet(coefs, dataset_path(spark, data_dir, "forecast_coefficients", name))


def fit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised maximum-posterior coefficients of the revenue series,
    stored as a coefficient table."""
    coefs = _fit(spark, data_dir, _series(spark, data_dir), "final")
    return coefs.select("scale", "k", "m", "delta", "beta", "sigma")


def predict_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal parts and forecast for history and the next 30 days."""
    series = _series(spark, data_dir)
    coefs = _fit(spark, data_dir, series)
    pred = fc.predict(fc.future_dates(series, periods=30), coefs)
    return pred.select("ds", "trend", "yearly", "weekly", "additive_terms", "multiplicative_terms", "yhat")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80% band around each forecast that widens into the future."""
    series = _series(spark, data_dir)
    coefs = _fit(spark, data_dir, series)
    pred = fc.predict(fc.future_dates(series, periods=30), coefs)
    return fc.intervals(pred, series).select("ds", "yhat", "yhat_lower", "yhat_upper")


def _backtest(spark, data_dir, series: DataFrame) -> DataFrame:
    split = fc.holdout_split(series, test_rows=HOLDOUT_ROWS)
    train = split.where(F.col("split") == "train").select("ds", "y")
    test = split.where(F.col("split") == "test").select("ds", "y")
    coefs = _fit(spark, data_dir, train)
    pred = fc.predict(test, coefs)
    return ev.forecast_errors(pred.select("y", "yhat"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit without the last 30 rows, forecast them and score the errors."""
    return _backtest(spark, data_dir, _series(spark, data_dir))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a seasonal-naive forecast (the value 7 days earlier) over
    the last 30 rows of the series, as a yardstick for the model."""
    series = _series(spark, data_dir)
    test = fc.holdout_split(series, test_rows=HOLDOUT_ROWS).where(F.col("split") == "test")
    prior = series.select(F.date_add("ds", 7).alias("ds"), F.col("y").alias("yhat"))
    return ev.forecast_errors(test.join(prior, "ds", "inner").select("y", "yhat"))


def _tried(series: DataFrame) -> DataFrame:
    """The series once for each setting and cutoff, with ``hidden`` for the rows to forecast; later rows are left out."""
    place = F.row_number().over(Window.orderBy(F.desc("ds")))  # one row for each day
    rows = series.select("ds", "y", place.alias("place"))
    rows = rows.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("multiplicative"))
    rows = rows.select("*", F.explode(F.array(*map(F.lit, CHANGEPOINT_PRIORS))).alias("changepoint_prior"))
    rows = rows.select("*", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff"))
    rows = rows.where(F.col("place") > F.col("cutoff") - HOLDOUT_ROWS)
    hidden = F.col("place") <= F.col("cutoff")
    return rows.select("*", hidden.alias("hidden"), F.when(hidden, F.col("cutoff") - F.col("place") + 1).otherwise(0).alias("step"))


def choose_settings(series: DataFrame) -> DataFrame:
    """Errors of each setting over the forecasts from all cutoffs, and which one is ``best``."""
    setting = ["multiplicative", "changepoint_prior"]
    keys, tried = [*setting, "cutoff"], _checkpoint(_tried(series))
    known = tried.where("not hidden").select(*keys, "ds", "y")
    # All settings and cutoffs are series of their own and are fitted at once.
    coefs = _checkpoint(fc.fit_forecast(known, keys, TRIAL_SWEEPS))
    pred = fc.intervals(fc.predict(tried.select(*keys, "ds", "hidden", "step"), coefs, keys), known, keys)
    pred = pred.where("hidden").join(tried.select(*keys, "ds", "y"), [*keys, "ds"])
    e = F.col("y") - F.col("yhat")
    scores = pred.groupBy(*setting).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y"))))).alias("mape"),
        F.avg(F.col("y").between(F.col("yhat_lower"), F.col("yhat_upper")).cast("int")).alias("coverage"),
    )
    return scores.withColumn("best", F.row_number().over(Window.orderBy("rmse", *setting)) == 1)


def choose_forecast_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether seasons add to the revenue's trend or multiply it, and how freely
    that may bend, judged by forecasts from three past days. The best setting
    is fitted to all rows, and that model stored."""
    series = _series(spark, data_dir)
    scores = _checkpoint(choose_settings(series))
    best = F.broadcast(scores.where("best").select("multiplicative", "changepoint_prior"))
    version = new_version(durable_path(spark, data_dir, "models", "chosen_forecast"))
    write_parquet(fc.fit_forecast(series.crossJoin(best)), version)
    complete_version(spark, version)
    return scores.select(
        F.when(F.col("multiplicative"), "multiplicative").otherwise("additive").alias("seasonality_mode"),
        F.col("changepoint_prior").cast("decimal(3,2)").alias("changepoint_prior"), "n", "mae", "rmse", "mape", "coverage", "best",
    )


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, refit on all rows and forecast 30, 60 and 90 days ahead.

    Writes the backtest metrics to the model metrics table, stores the final
    coefficients, and writes one forecast folder per horizon (the longest
    horizon is predicted once and cut per horizon)."""
    series = _series(spark, data_dir)
    errors = _backtest(spark, data_dir, series)
    write_model_report(spark, ev.unpivot_metrics(errors, FORECAST_MODEL), metrics_path(spark, data_dir))
    coefs = _fit(spark, data_dir, series, "final")
    dates = fc.future_dates(series, periods=max(HORIZONS))
    pred = fc.intervals(fc.predict(dates, coefs), series).where(F.col("is_future"))
    horizons = F.explode(F.array(*[F.lit(h) for h in HORIZONS])).alias("horizon")
    out = pred.select(horizons, "*").where(F.col("step") <= F.col("horizon")).select(
        F.col("horizon").cast("int"), "ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly",
        "additive_terms", "multiplicative_terms",
    )
    stored = write_parquet(out, dataset_path(spark, data_dir, "forecasts"), partition_by=["horizon"])
    write_csv(stored, dataset_path(spark, data_dir, "forecasts_csv"), dialect="plain", partition_by=["horizon"])
    return stored.select(
        F.col("horizon").cast("int"), "ds", "yhat", "yhat_lower", "yhat_upper", "trend", "weekly", "yearly",
        "additive_terms", "multiplicative_terms",
    )


def forecast_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate trimmed, windowed and fitted revenue series for every
    customer state, forecast 30 days past each state's last date. All
    states are fitted in one ``applyInPandas`` pass, one task per state."""
    mk = Marketplace(spark, data_dir)
    rev = mk.order_revenue.join(mk.dim_customer.select("customer_id", "customer_state"), "customer_id", "inner")
    rev = rev.where(F.col("customer_state").isNotNull() & F.col("order_date").isNotNull())
    daily = rev.groupBy("customer_state", "order_date").agg(
        F.sum(F.col("order_payment_value").cast("double")).alias("daily_revenue")
    )
    keys = ["customer_state"]
    series = fc.revenue_series(daily, keys=keys)
    series = _checkpoint(series)
    sizes = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 10).drop("_n")
    series = series.join(sizes, keys, "left_semi")
    coefs = _checkpoint(fc.fit_forecast(series, keys))
    fut = fc.future_dates(series, keys, periods=30).where(F.col("is_future"))
    pred = fc.predict(fut, coefs, keys)
    return pred.select("customer_state", "ds", "trend", "yearly", "weekly", "yhat")
