"""Data-quality profiles and distribution summaries.

Each profile scans a table once: all per-column counts of one table are one
``agg`` whose single row is then unpivoted, and per-column statistics run on
an unpivoted long table grouped by column, so adding columns adds
expressions, not scans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.columns import is_blank
from bazaar.functions.stats import exact_quantiles, join_groups, pearson, quantile_columns
from bazaar.sources.tables import POSITION

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(name: str, df: DataFrame) -> DataFrame:
    """The first row of a table read with its position: one row per column, the value as text.

    The least file name with rows comes from a scan without columns; only that file is read.
    """
    cols = [c for c in df.columns if c != POSITION]
    first = df.agg(F.min(f"{POSITION}.file")).first()[0]
    row = df.where(F.col(f"{POSITION}.file") == first).groupBy().agg(
        F.min_by(F.struct(*[F.col(c).cast("string").alias(c) for c in cols]), F.col(f"{POSITION}.row")).alias("_r")
    )
    return row.where(F.col("_r").isNotNull()).select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"), F.col(f"_r.{c}").alias("value"))
            for i, c in enumerate(cols)
        ])).alias("_s")
    ).select(F.lit(name).alias("table_name"), "_s.*")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` occurs in no row of ``parent``."""
    keys = parent.select(F.col(parent_column).alias("_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_key"), "left_anti")


def table_overview(name: str, df: DataFrame) -> DataFrame:
    """Declared type, row count and non-null count of every column, from one
    aggregation over the table."""
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(cols)]
    long = df.agg(*aggs).select(
        "n_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                     F.lit(types[c]).alias("data_type"), F.col(f"nn{i}").alias("n_non_null"))
            for i, c in enumerate(cols)
        ])).alias("_s"),
    )
    return long.select(
        F.lit(name).alias("table_name"), "_s.column_name", F.col("_s.ordinal").cast("int").alias("ordinal"),
        "_s.data_type", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("_s.n_non_null").cast("bigint").alias("n_non_null"),
    )


def null_counts(name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"nul{i}"))
        blank = F.count_if(is_blank(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(0)
        aggs.append(blank.alias(f"bl{i}"))
    row = df.agg(*aggs)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"nul{i}").alias("n_null"), F.col(f"bl{i}").alias("n_blank"))
        for i, f in enumerate(fields)
    ])).alias("_s"))
    return long.select(
        F.lit(name).alias("table_name"), "_s.column_name",
        F.col("_s.n_null").cast("bigint").alias("n_null"), F.col("_s.n_blank").cast("bigint").alias("n_blank"),
    )


def duplicate_count(name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (nulls in the same place compare equal).
    Identical rows are combined map-side by the grouping."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("n_duplicates"),
    ).select(F.lit(name).alias("table_name"), "n_rows", "n_duplicates")


ORDER_TIMESTAMP_FLAGS = (
    ("order_purchase_timestamp", "purchase_missing"),
    ("order_approved_at", "approved_missing"),
    ("order_delivered_carrier_date", "carrier_missing"),
    ("order_delivered_customer_date", "delivered_missing"),
    ("order_estimated_delivery_date", "estimated_missing"),
)


def null_patterns(orders: DataFrame) -> DataFrame:
    flags = [(F.col(c).isNull() | is_blank(c)).alias(name) for c, name in ORDER_TIMESTAMP_FLAGS]
    return orders.select(*flags).groupBy(*[n for _, n in ORDER_TIMESTAMP_FLAGS]).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def negative_check(name: str, df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    row = df.agg(*[F.count_if(F.col(c) < 0).alias(f"neg{i}") for i, c in enumerate(cols)])
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"neg{i}").alias("n_negative")) for i, c in enumerate(cols)
    ])).alias("_s"))
    return long.select(
        F.lit(name).alias("table_name"), "_s.column_name",
        (F.col("_s.n_negative") > 0).alias("has_negative"), F.col("_s.n_negative").cast("bigint").alias("n_negative"),
    )


def numeric_long(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, value double) for every numeric column."""
    cols = numeric_columns(df)
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
    ])).alias("_s")).select(F.lit(name).alias("table_name"), "_s.column_name", "_s.value")


def describe_numeric(long: DataFrame) -> DataFrame:
    """n, mean, sample deviation, min, exact quartiles and max per
    (table_name, column_name) of a long numeric table."""
    keys = ["table_name", "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count("value").cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(
        exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=keys), keys, {0.25: "q25", 0.5: "median", 0.75: "q75"}
    )
    out = basic.join(quarts, keys, "left")
    return out.select(
        *keys, "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "q25", "median", "q75", "max"
    )


def distinct_values(df: DataFrame, column: str, attribute: str | None = None) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(attribute or column).alias("attribute"), "value", "n")
    )


def equal_width_histogram(long: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of ``x`` per ``scale`` in ``bins`` equal-width bins from min to
    max (the last bin includes the max; a zero range is widened by 0.5 each
    way). Empty bins appear with 0. The per-scale ranges and the bin grid
    are as small as the number of scales times ``bins``."""
    rng = long.groupBy("scale").agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    rng = rng.select(
        "scale",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    binned = long.join(F.broadcast(rng), "scale", "inner").select(
        "scale",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("scale", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("scale", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["scale", "bin"], "left").select(
        "scale",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def gaussian_kde(df: DataFrame, key: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``key`` on an evenly spaced
    grid from min - 3h to max + 3h, with Scott's bandwidth h = s n^(-1/5).

    Equal values are counted first. Each distinct value then adds its kernel,
    times its count, to every grid point (a fixed fan-out of ``points``), summed
    with a partial aggregation, so no group is gathered. Groups with n < 2 or zero
    deviation are skipped.
    """
    x = F.col(value).cast("double")
    data = df.select(key, x.alias("_x")).where(F.col("_x").isNotNull())
    params = data.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_mn"), F.max("_x").alias("_mx")
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    params = params.withColumns(
        {"_g0": F.col("_mn") - 3 * F.col("_h"),
         "_step": ((F.col("_mx") + 3 * F.col("_h")) - (F.col("_mn") - 3 * F.col("_h"))) / F.lit(points - 1)}
    )
    grid_x = F.col("_g0") + F.col("point") * F.col("_step")
    counts = data.groupBy(key, "_x").agg(F.count(F.lit(1)).alias("_c"))
    fanned = join_groups(counts, params, [key], F.col("_x")).select(
        key, "_x", "_c", "_h", "_n", "_g0", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    z = (grid_x - F.col("_x")) / F.col("_h")
    summed = fanned.groupBy(key, "point").agg(F.sum(F.col("_c") * F.exp(-z * z / 2)).alias("_k"))
    out = summed.join(params, key, "inner")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        key, F.col("point").cast("int").alias("point"), grid_x.alias("x"), (F.col("_k") / norm).alias("density")
    )


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles (exact, interpolated), whiskers at the furthest values
    within 1.5 IQR of the box, and the outlier count, per ``key``."""
    data = df.select(key, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    quarts = quantile_columns(
        exact_quantiles(data, "_v", [0.25, 0.5, 0.75], by=[key]), [key], {0.25: "q1", 0.5: "median", 0.75: "q3"}
    )
    fenced = quarts.withColumns(
        {"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")), "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}
    )
    counts = data.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = join_groups(counts, fenced.select(key, "_lo", "_hi"), [key], F.col("_v"))
    outside = (F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))
    whisk = joined.groupBy(key).agg(
        F.sum("_c").cast("bigint").alias("n"),
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.sum(F.when(outside, F.col("_c")).otherwise(0)).alias("_out_fence"),
    )
    out = whisk.join(quarts, key, "inner")
    # Values outside [whisker_low, whisker_high] are exactly those outside the fences.
    return out.select(
        key, "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("_out_fence").cast("bigint").alias("n_outliers")
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (pairwise complete
    rows), from one aggregation over the upper triangle."""
    aggs = []
    idx = {}
    for i, a in enumerate(columns):
        for j in range(i, len(columns)):
            b = columns[j]
            name = f"r_{i}_{j}"
            idx[(i, j)] = name
            aggs.append(pearson(F.col(a), F.col(b)).alias(name))
    row = df.agg(*aggs)
    structs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            name = idx[(min(i, j), max(i, j))]
            r = F.col(name)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            structs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
    return row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.a", "_s.b", "_s.r")
