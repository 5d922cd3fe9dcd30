"""Keyed daily revenue forecasting: a piecewise-linear trend with automatic
changepoints and yearly and weekly Fourier seasonality, fitted by penalised
maximum posterior (the model of Taylor and Letham, "Forecasting at Scale",
2018). Seasons are added to the trend, or multiply it where they grow with it.

Every step takes ``keys`` (columns naming a series; empty means one series)
so any number of series are built, fitted and predicted at once:

* the series, the holdout split, the future dates and the design terms are
  Spark expressions and windows *per series* (a series has one row per day,
  so a window over one series is bounded by the calendar, not the data);
* the fit of one series is a small penalised solve run on executors with
  ``applyInPandas``; it returns one coefficient row per series;
* prediction joins coefficients back and evaluates the components with
  ``aggregate(zip_with(...))`` on the JVM.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.stats import exact_quantiles

YEARLY_ORDER, YEARLY_PERIOD = 10, 365.25
WEEKLY_ORDER, WEEKLY_PERIOD = 3, 7.0
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.3
SEASONALITY_PRIOR = 10.0
TREND_PRIOR = 5.0
SIGMA_PRIOR = 0.5
MAX_SWEEPS = 20_000


def _keys(keys) -> list[str]:
    return list(keys or [])


def _with_key(df: DataFrame, keys) -> tuple[DataFrame, list[str]]:
    """Series keys, adding a constant one when there are none."""
    keys = _keys(keys)
    if keys:
        return df, keys
    return df.withColumn("_series", F.lit(0)), ["_series"]


def revenue_series(daily: DataFrame, keys=(), q: float = 0.995, start: str = "2017-02-01",
                   end: str = "2018-08-01", date_col: str = "order_date", value_col: str = "daily_revenue") -> DataFrame:
    """(keys..., ds, y): spike days above the exact ``q`` quantile of the
    series (taken before the date window) removed, then cut to
    [start, end]."""
    df, k = _with_key(daily.select(*_keys(keys), F.col(date_col).alias("ds"), F.col(value_col).cast("double").alias("y")), keys)
    df = df.where(F.col("ds").isNotNull() & F.col("y").isNotNull())
    thr = exact_quantiles(df, "y", [q], by=k).select(*k, F.col("quantile").alias("_thr"))
    kept = df.join(thr, k, "inner").where(
        (F.col("y") <= F.col("_thr")) & F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    return kept.select(*_keys(keys), "ds", "y")


def holdout_split(series: DataFrame, keys=(), test_rows: int = 30) -> DataFrame:
    """'test' for the last ``test_rows`` rows of each series by ds, else 'train'."""
    df, k = _with_key(series, keys)
    w = Window.partitionBy(*k).orderBy(F.desc("ds"))
    out = df.withColumn("split", F.when(F.row_number().over(w) <= test_rows, "test").otherwise("train"))
    return out.select(*_keys(keys), "ds", "y", "split")


def future_dates(series: DataFrame, keys=(), periods: int = 30) -> DataFrame:
    """History dates (step 0) plus the next ``periods`` days per series."""
    if not 1 <= periods <= 365:
        raise ValueError("periods must be between 1 and 365")
    df, k = _with_key(series, keys)
    hist = df.select(*k, "ds", F.lit(False).alias("is_future"), F.lit(0).alias("step"))
    last = df.groupBy(*k).agg(F.max("ds").alias("_last"))
    fut = last.select(*k, "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step")).select(
        *k, F.date_add("_last", F.col("step")).alias("ds"), F.lit(True).alias("is_future"), F.col("step").cast("int")
    )
    out = hist.unionByName(fut)
    return out.select(*_keys(keys), "ds", "is_future", F.col("step").cast("int").alias("step"))


def _fourier(d, period: float, order: int):
    terms = []
    for i in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * i / period) * d
        terms += [F.sin(angle), F.cos(angle)]
    return F.array(*terms)


def series_scaling(series: DataFrame, keys=()) -> DataFrame:
    """Per series: time origin and span, and the changepoint times s_j.

    h = floor(0.8 n) history rows hold c = min(25, h - 1) changepoints at the
    0-based rows round(j (h - 1) / c), j = 1..c (half to even, in exact
    integer arithmetic)."""
    df, k = _with_key(series, keys)
    w = Window.partitionBy(*k).orderBy("ds")
    idx = df.withColumn("_i", F.row_number().over(w) - 1)
    stats = df.groupBy(*k).agg(F.min("ds").alias("_t0"), F.max("ds").alias("_t1"), F.count(F.lit(1)).alias("_n"))
    stats = stats.withColumn("_span", F.greatest(F.datediff("_t1", "_t0"), F.lit(1)).cast("double"))
    stats = stats.withColumn("_h", F.floor(F.col("_n") * CHANGEPOINT_RANGE).cast("bigint"))
    stats = stats.withColumn("_c", F.least(F.lit(N_CHANGEPOINTS), F.col("_h") - 1).cast("int"))

    def num(j):
        return j * (F.col("_h") - 1)

    cps = stats.where(F.col("_c") > 0).select(*k, "_c", F.explode(F.sequence(F.lit(1), F.col("_c"))).alias("_j"))
    cps = cps.join(stats.select(*k, "_h"), k, "inner")
    q_, r_ = F.floor(num(F.col("_j")) / F.col("_c")), F.pmod(num(F.col("_j")), F.col("_c"))
    twice = 2 * r_
    rounded = (
        F.when(twice > F.col("_c"), q_ + 1)
        .when(twice == F.col("_c"), q_ + F.pmod(q_, F.lit(2)))
        .otherwise(q_)
    ).cast("bigint")
    cps = cps.select(*k, "_j", rounded.alias("_i"))
    cp_t = cps.join(idx.select(*k, "_i", "ds"), [*k, "_i"], "inner").join(stats.select(*k, "_t0", "_span"), k, "inner")
    cp_t = cp_t.groupBy(*k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_j", (F.datediff("ds", "_t0") / F.col("_span")).alias("s")))),
            lambda x: x["s"],
        ).alias("_cps")
    )
    out = stats.join(cp_t, k, "left").withColumn("_cps", F.coalesce("_cps", F.array().cast("array<double>")))
    return out.select(*k, "_t0", "_span", "_n", "_cps")


def design(dates: DataFrame, scaling: DataFrame, keys) -> DataFrame:
    """t, changepoint ramps and Fourier terms for each (series, ds)."""
    k = keys
    df = dates.join(scaling, k, "inner")
    t = F.datediff("ds", "_t0") / F.col("_span")
    d = F.datediff("ds", F.lit("1970-01-01").cast("date")).cast("double")
    return df.withColumns({
        "t": t,
        "ramps": F.transform("_cps", lambda s: F.greatest(t - s, F.lit(0.0))),
        "yearly": _fourier(d, YEARLY_PERIOD, YEARLY_ORDER),
        "weekly": _fourier(d, WEEKLY_PERIOD, WEEKLY_ORDER),
    })


def forecast_basis(series: DataFrame, keys=()) -> DataFrame:
    """Scaled time, changepoint ramps and Fourier terms of every series row."""
    df, k = _with_key(series, keys)
    scaling = series_scaling(df, k)
    out = design(df, scaling, k)
    return out.select(*_keys(keys), "ds", "t", "ramps", "yearly", "weekly")


# -- fitting ------------------------------------------------------------------

def log_posterior(theta: np.ndarray, sigma: float, G, b, yy, n, n_cp, tau=CHANGEPOINT_PRIOR) -> float:
    """Log posterior (up to a constant) of scaled coefficients theta =
    [k, m, delta..., beta...] and noise sigma, from the Gram matrix."""
    rss = yy - 2 * b @ theta + theta @ G @ theta
    k, m = theta[0], theta[1]
    delta = theta[2:2 + n_cp]
    beta = theta[2 + n_cp:]
    return float(
        -n * math.log(sigma) - rss / (2 * sigma * sigma)
        - (k * k + m * m) / (2 * TREND_PRIOR ** 2)
        - np.abs(delta).sum() / tau
        - (beta @ beta) / (2 * SEASONALITY_PRIOR ** 2)
        - sigma * sigma / (2 * SIGMA_PRIOR ** 2)
    )


def fit_penalised(X: np.ndarray, y: np.ndarray, n_cp: int, tau: float = CHANGEPOINT_PRIOR,
                  max_sweeps: int = MAX_SWEEPS, tol: float = 1e-13):
    """Maximise the log posterior by block coordinate ascent: an exact ridge
    solve for trend level, slope and seasonal terms, coordinate-wise soft
    thresholding for the Laplace-penalised slope changes, and the closed-form
    noise update, until the objective stops moving."""
    n, p = X.shape
    G = X.T @ X
    b = X.T @ y
    yy = float(y @ y)
    ridge = np.zeros(p)
    ridge[0:2] = 1 / TREND_PRIOR ** 2
    ridge[2 + n_cp:] = 1 / SEASONALITY_PRIOR ** 2
    l2 = np.r_[np.arange(2), np.arange(2 + n_cp, p)]
    l1 = np.arange(2, 2 + n_cp)
    theta = np.zeros(p)
    sigma = max(float(np.std(y)), 1e-3)
    last = -np.inf
    for _ in range(max_sweeps):
        s2 = sigma * sigma
        rhs = b[l2] - G[np.ix_(l2, l1)] @ theta[l1]
        A = G[np.ix_(l2, l2)] / s2 + np.diag(ridge[l2])
        try:
            theta[l2] = np.linalg.solve(A, rhs / s2)
        except np.linalg.LinAlgError:
            theta[l2] = np.linalg.lstsq(A, rhs / s2, rcond=None)[0]
        for j in l1:
            a = G[j, j] / s2
            if a <= 0:
                theta[j] = 0.0
                continue
            r = (b[j] - G[j] @ theta + G[j, j] * theta[j]) / s2
            theta[j] = math.copysign(max(abs(r) - 1 / tau, 0.0), r) / a
        rss = max(yy - 2 * b @ theta + theta @ G @ theta, 0.0)
        # Stationary point of -n log s - rss / (2 s^2) - s^2 / (2 p^2) in u = s^2.
        p2 = SIGMA_PRIOR ** 2
        s2 = p2 * (-n + math.sqrt(n * n + 4 * rss / p2)) / 2
        sigma = max(math.sqrt(max(s2, 0.0)), 1e-8)
        lp = log_posterior(theta, sigma, G, b, yy, n, n_cp, tau)
        if abs(lp - last) <= tol * max(1.0, abs(lp)):
            break
        last = lp
    return theta, sigma


def fit_multiplicative(trend: np.ndarray, seasons: np.ndarray, y: np.ndarray, n_cp: int, tau: float = CHANGEPOINT_PRIOR,
                       rounds: int = 200, tol: float = 1e-10):
    """The coefficients of y = (trend @ a) * (1 + seasons @ b), with the same priors: a and b are solved in turn,
    each a linear fit while the other stands, until they stop moving."""
    beta, theta, sigma = np.zeros(seasons.shape[1]), np.zeros(trend.shape[1]), 1.0
    for _ in range(rounds):
        last = np.r_[theta, beta]
        theta, sigma = fit_penalised(trend * (1 + seasons @ beta)[:, None], y, n_cp, tau, max_sweeps=200)
        level = trend @ theta
        scaled = seasons * level[:, None]
        ridge = np.eye(seasons.shape[1]) * sigma ** 2 / SEASONALITY_PRIOR ** 2
        beta = np.linalg.solve(scaled.T @ scaled + ridge, scaled.T @ (y - level))
        if np.abs(np.r_[theta, beta] - last).max() <= tol:
            break
    return np.r_[theta, beta], sigma


def coefficient_spread(X: np.ndarray, sigma: float, n_cp: int, tau: float) -> np.ndarray:
    """Covariance of the coefficients, given the noise and each one's prior variance (2 tau^2 for a Laplace prior)."""
    prior = np.full(X.shape[1], SEASONALITY_PRIOR ** 2)
    prior[:2], prior[2:2 + n_cp] = TREND_PRIOR ** 2, 2 * tau ** 2
    return np.linalg.inv(X.T @ X / sigma ** 2 + np.diag(1 / prior))


def _fit_group(pdf: pd.DataFrame, key_names: list[str], max_sweeps: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    y = pdf["y"].to_numpy(dtype=float)
    scale = float(np.max(np.abs(y))) if len(y) else 1.0
    if scale == 0:
        scale = 1.0
    n_cp = len(pdf["ramps"].iloc[0]) if len(pdf) else 0
    X = np.column_stack([
        pdf["t"].to_numpy(dtype=float),
        np.ones(len(pdf)),
        np.vstack(pdf["ramps"].to_numpy()) if n_cp else np.zeros((len(pdf), 0)),
        np.vstack(pdf["yearly"].to_numpy()),
        np.vstack(pdf["weekly"].to_numpy()),
    ])
    multiplicative, tau = bool(pdf["multiplicative"].iloc[0]), float(pdf["changepoint_prior"].iloc[0])
    if multiplicative:
        trend, seasons = X[:, :2 + n_cp], X[:, 2 + n_cp:]
        theta, sigma = fit_multiplicative(trend, seasons, y / scale, n_cp, tau)
        # How the forecast changes with each coefficient.
        X = np.hstack([trend * (1 + seasons @ theta[2 + n_cp:])[:, None], seasons * (trend @ theta[:2 + n_cp])[:, None]])
    else:
        theta, sigma = fit_penalised(X, y / scale, n_cp, tau, max_sweeps)
    row = {c: pdf[c].iloc[0] for c in key_names}
    row.update({
        "scale": scale, "k": float(theta[0]), "m": float(theta[1]),
        "delta": [float(v) for v in theta[2:2 + n_cp]], "beta": [float(v) for v in theta[2 + n_cp:]],
        "sigma": float(sigma), "changepoints": [float(v) for v in pdf["_cps"].iloc[0]],
        "t0": pdf["_t0"].iloc[0], "span": float(pdf["_span"].iloc[0]), "n": int(len(pdf)), "multiplicative": multiplicative,
        "spread": coefficient_spread(X, sigma, n_cp, tau).tolist(), "bend_rate": n_cp * 2 * tau ** 2,
    })
    return pd.DataFrame([row])


def fit_forecast(series: DataFrame, keys=(), max_sweeps: int = MAX_SWEEPS) -> DataFrame:
    """One coefficient row per series: scale S, k, m, delta, beta (yearly
    then weekly), sigma, plus the changepoints and time scaling needed to
    predict. Each series is solved on an executor by ``applyInPandas``; a
    series has at most one row per day.

    Columns ``multiplicative`` and ``changepoint_prior`` of ``series``, if there
    are any, choose the model of each series: whether seasons multiply the
    trend, and how freely it may bend."""
    df, k = _with_key(series, keys)
    for name, usual in (("multiplicative", False), ("changepoint_prior", CHANGEPOINT_PRIOR)):
        df = df if name in df.columns else df.withColumn(name, F.lit(usual))
    scaling = series_scaling(df, k)
    chosen = [c for c in ("multiplicative", "changepoint_prior") if c not in k]
    basis = design(df, scaling, k).select(*k, *chosen, "ds", "y", "t", "ramps", "yearly", "weekly", "_cps", "_t0", "_span")
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in basis.schema.fields if f.name in k)
    schema = (f"{key_fields}, scale double, k double, m double, delta array<double>, beta array<double>, "
              "sigma double, changepoints array<double>, t0 date, span double, n bigint, spread array<array<double>>, bend_rate double")
    schema += "" if "multiplicative" in k else ", multiplicative boolean"
    out = basis.groupBy(*k).applyInPandas(lambda pdf: _fit_group(pdf, k, max_sweeps), schema=schema)
    return out if _keys(keys) else out.drop("_series")


def _dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(dates: DataFrame, coefs: DataFrame, keys=()) -> DataFrame:
    """trend, yearly, weekly, additive_terms, multiplicative_terms and yhat
    for every (series, ds) of ``dates``; ``t`` may run past 1 into the
    future. Seasons that multiply the trend are given as shares of it.

    ``yhat_sd`` tells how far off the forecast may be besides the noise: the
    coefficients are known only so well, and the trend goes on bending, as
    often as it had changepoints and with the same prior on each step. Steps of
    variance v at a rate r add up to a variance of r * v * h^3 / 3 after a time h."""
    d, k = _with_key(dates, keys)
    c, _ = _with_key(coefs, keys)
    df = d.join(c, k, "inner")
    t = F.datediff("ds", "t0") / F.col("span")
    dd = F.datediff("ds", F.lit("1970-01-01").cast("date")).cast("double")
    ramps = F.transform("changepoints", lambda s: F.greatest(t - s, F.lit(0.0)))
    ny = 2 * YEARLY_ORDER
    trend = F.col("scale") * (F.col("k") * t + F.col("m") + _dot(F.col("delta"), ramps))
    unit = F.when(F.col("multiplicative"), F.lit(1.0)).otherwise(F.col("scale"))
    yearly = unit * _dot(F.slice("beta", 1, ny), _fourier(dd, YEARLY_PERIOD, YEARLY_ORDER))
    weekly = unit * _dot(F.slice("beta", ny + 1, 2 * WEEKLY_ORDER), _fourier(dd, WEEKLY_PERIOD, WEEKLY_ORDER))
    out = df.withColumns({"trend": trend, "yearly": yearly, "weekly": weekly})
    seasons = F.col("yearly") + F.col("weekly")
    # What the forecast changes by with each coefficient: the terms themselves, or these times the other factor.
    by_trend = F.when(F.col("multiplicative"), 1 + seasons).otherwise(1.0)
    by_season = F.when(F.col("multiplicative"), F.col("trend") / F.col("scale")).otherwise(1.0)
    terms = F.concat(_fourier(dd, YEARLY_PERIOD, YEARLY_ORDER), _fourier(dd, WEEKLY_PERIOD, WEEKLY_ORDER))
    slopes = F.concat(
        F.transform(F.concat(F.array(t, F.lit(1.0)), ramps), lambda v: v * by_trend), F.transform(terms, lambda v: v * by_season)
    )
    out = out.withColumn("_slopes", slopes)
    known = _dot(F.transform("spread", lambda row: _dot(row, F.col("_slopes"))), F.col("_slopes"))
    bends = F.col("bend_rate") * F.pow(by_trend, 2) * F.pow(F.greatest(t - 1, F.lit(0.0)), 3) / 3
    out = out.withColumn("yhat_sd", F.col("scale") * F.sqrt(F.greatest(known, F.lit(0.0)) + bends))
    out = out.withColumns({
        "additive_terms": F.when(F.col("multiplicative"), 0.0).otherwise(seasons),
        "multiplicative_terms": F.when(F.col("multiplicative"), seasons).otherwise(0.0),
    }).withColumn("yhat", F.col("trend") * (1 + F.col("multiplicative_terms")) + F.col("additive_terms"))
    extra = [c for c in dates.columns if c not in (*_keys(keys), "ds")]
    return out.select(*_keys(keys), "ds", *extra, "trend", "yearly", "weekly", "additive_terms",
                      "multiplicative_terms", "yhat", "yhat_sd")


def intervals(pred: DataFrame, history: DataFrame, keys=(), coverage: float = 0.8) -> DataFrame:
    """A symmetric band around ``yhat``: on history dates its half-width is
    the ``coverage`` quantile of absolute history residuals of the series
    (so it holds about that share of the actual values), and on future dates
    the forecast's own variance is added (see :func:`predict`), and the band
    never gets narrower again. Repeatable, no random draws. ``pred`` needs
    ``step`` (0 for history)."""
    p, k = _with_key(pred, keys)
    h, _ = _with_key(history, keys)
    res = p.join(h.select(*k, "ds", "y"), [*k, "ds"], "inner").withColumn("_ae", F.abs(F.col("y") - F.col("yhat")))
    width = exact_quantiles(res, "_ae", [coverage], by=k).select(*k, F.col("quantile").alias("_hw"))
    out = p.join(width, k, "left")
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    widest = F.max(F.when(F.col("step") > 0, F.col("yhat_sd")).otherwise(0.0)).over(Window.partitionBy(*k).orderBy("step"))
    half = F.sqrt(F.pow(F.coalesce(F.col("_hw"), F.lit(0.0)), 2) + F.pow(z * widest, 2))
    out = out.withColumns({"yhat_lower": F.col("yhat") - half, "yhat_upper": F.col("yhat") + half})
    return out.drop("_hw", *([] if _keys(keys) else ["_series"]))
