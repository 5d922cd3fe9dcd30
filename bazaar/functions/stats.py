"""Distributed statistics: exact interpolated quantiles and Pearson
correlation that never gather a group on one task.

Exact quantiles
---------------
Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer. ``exact_quantiles`` instead finds the order statistics
by rank:

1. distinct values are counted per group (partial aggregation collapses a
   hot value before the shuffle);
2. an approximate sketch of each group's distinct values cuts it into about
   ``buckets`` ranges of similar size;
3. bucket totals (a small table) give each bucket's rank offset, and a
   running count inside each (group, bucket) gives every distinct value its
   exact rank range;
4. each wanted rank is routed to its bucket and joined on (group, bucket),
   so the only per-row work is inside balanced buckets.

The result equals linear interpolation at position ``q * (n - 1)`` of the
sorted values, the rule of numpy's default and of Spark's ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpoint_root


SPREAD = 64


def join_groups(rows: DataFrame, groups: DataFrame, by, salt: Column) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per ``by``.

    Every group's one row is laid out ``SPREAD`` times and its ``rows`` are dealt
    over these by a hash of ``salt``, so a group that holds most of the table is
    still shared by many tasks.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(SPREAD)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copies, [*by, "_salt"], "inner").drop("_salt")


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs,
    by: list[str] | tuple[str, ...] = (),
    weight: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``by`` group, interpolated linearly.

    Returns one row per group and quantile: ``by...``, ``q``, ``n`` (the
    number of non-null values, or their total weight) and ``quantile``.
    Null values are ignored. ``weight`` gives each row a whole-number
    multiplicity (rows with weight <= 0 are ignored).
    """
    by = list(by)
    single = not by
    if single:
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    v = F.col(value).cast("double")
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    base = df.select(*by, v.alias("_v"), w.alias("_w")).where(F.col("_v").isNotNull() & (F.col("_w") > 0))

    # Every later step reads the distinct-value counts, so they are computed
    # once and checkpointed to the session's checkpoint folder (reliable
    # storage, lineage cut) instead of re-running the input plan per branch.
    checkpoint_root(df.sparkSession)
    counts = base.groupBy(*by, "_v").agg(F.sum("_w").alias("_c")).checkpoint(eager=True)
    cut_points = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*by).agg(
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in cut_points]), 10 * buckets).alias("_bounds"),
        F.sum("_c").alias("_n"),
    )
    bucketed = join_groups(counts, bounds, by, F.col("_v"))
    bucketed = bucketed.withColumn(
        "_b", F.size(F.filter(F.array_distinct("_bounds"), lambda x: x < F.col("_v")))
    ).drop("_bounds")

    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    offset_w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_bc").over(offset_w), F.lit(0)))

    run_w = Window.partitionBy(*by, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.withColumn("_end", F.sum("_c").over(run_w)).join(
        totals.select(*by, "_b", "_off"), [*by, "_b"], "inner"
    )
    ranked = ranked.select(
        *by, "_b", "_v", (F.col("_off") + F.col("_end") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_end") - 1).alias("_hi"),
    )

    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    targets = bounds.select(*by, "_n", F.posexplode(q_arr).alias("_qi", "q"))
    pos = F.col("q") * (F.col("_n") - 1)
    targets = targets.withColumns(
        {"_r0": F.floor(pos).cast("bigint"), "_frac": pos - F.floor(pos)}
    ).withColumn("_r1", F.least(F.col("_r0") + 1, F.col("_n") - 1))
    ranks = targets.select(*by, "_qi", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("_r0").alias("rank")),
        F.struct(F.lit(1).alias("side"), F.col("_r1").alias("rank")),
    )).alias("_t")).select(*by, "_qi", "_t.side", "_t.rank")

    # Route each wanted rank to the bucket whose rank range holds it.
    span = totals.select(*by, "_b", F.col("_off").alias("_s"), (F.col("_off") + F.col("_bc") - 1).alias("_e"))
    ranks = ranks.join(span, by, "inner")
    ranks = ranks.where((F.col("rank") >= F.col("_s")) & (F.col("rank") <= F.col("_e"))).select(
        *by, "_qi", "side", "rank", "_b"
    )
    hits = ranks.join(ranked, [*by, "_b"], "inner").where(
        (F.col("rank") >= F.col("_lo")) & (F.col("rank") <= F.col("_hi"))
    )
    picked = hits.groupBy(*by, "_qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_v1"),
    )
    out = targets.join(picked, [*by, "_qi"], "inner")
    return out.select(
        *([] if single else by),
        "q",
        F.col("_n").alias("n"),
        (F.col("_v0") + (F.col("_v1") - F.col("_v0")) * F.col("_frac")).alias("quantile"),
    )


def quantile_columns(quantiles: DataFrame, by, names: dict[float, str]) -> DataFrame:
    """Pivot the long output of :func:`exact_quantiles` into one column per
    quantile, named by ``names`` (quantile -> column name). The pivot values
    are given up front, so Spark does not scan for them."""
    by = list(by)
    aggs = [F.max(F.when(F.col("q") == F.lit(float(q)), F.col("quantile"))).alias(name) for q, name in names.items()]
    return quantiles.groupBy(*by).agg(*aggs)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null (not an
    error) when fewer than two such rows or either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    sxy = F.regr_sxy(yy, xx)
    sxx = F.regr_sxx(yy, xx)
    syy = F.regr_syy(yy, xx)
    return F.try_divide(sxy, F.sqrt(sxx * syy))
