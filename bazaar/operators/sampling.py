"""Repeatable ranking, top-k and splitting that never gather a group on one
task.

Rows are ordered by a seeded 64-bit hash of their id, so a choice depends
only on the seed and the ids, never on partitioning or row order.

``hash_rank`` numbers rows within a group in hash order without a window
over the whole group: the hash's top bits cut every group into buckets of
bounded size, bucket sizes (a small table) give each bucket's offset, and a
window runs inside each (group, bucket) only.

``top_k_per_group`` keeps the k best rows per group in rounds whose windows
are each bounded (an input partition, a hash bucket of candidates, then at
most k * buckets candidates per group).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.stats import join_groups
from bazaar.session import checkpoint_root

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKET_BITS = 40


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_rank(df: DataFrame, by: list[str], id_col: str, seed: int, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (0-based) numbering rows within ``by`` in the order of
    ``seeded_hash(seed, id)`` (unsigned), ties by id.

    Each group is cut by the top bits of the hash into about n / 2^20
    buckets (the bit count comes from the group's size), so a window never
    holds more than about a million rows however large a group is; bucket
    sizes give each bucket's offset.
    """
    by = list(by)
    tagged = df.withColumn("_h", seeded_hash(seed, id_col))
    sizes = tagged.groupBy(*by).agg(F.count(F.lit(1)).alias("_gn"))
    bits = F.least(F.greatest(F.ceil(F.log2(F.col("_gn") / F.lit(float(ROWS_PER_BUCKET)))), F.lit(0)),
                   F.lit(MAX_BUCKET_BITS)).cast("int")
    sizes = sizes.select(*by, bits.alias("_bits")) if by else sizes.select(bits.alias("_bits"), F.lit(0).alias("_g"))
    if not by:
        tagged = tagged.withColumn("_g", F.lit(0))
    keys = by or ["_g"]
    tagged = join_groups(tagged, sizes, keys, F.col("_h"))
    tagged = tagged.withColumn(
        "_bk", F.when(F.col("_bits") > 0, F.expr("shiftrightunsigned(_h, 64 - _bits)")).otherwise(F.lit(0))
    )
    counts = tagged.groupBy(*keys, "_bk").agg(F.count(F.lit(1)).alias("_sz"))
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_sz").over(before), F.lit(0))).drop("_sz")
    # Flipping the sign bit makes signed order equal unsigned hash order.
    unsigned = F.col("_h").bitwiseXOR(F.lit(-(1 << 63)).cast("bigint"))
    inner = Window.partitionBy(*keys, "_bk").orderBy(unsigned, id_col)
    ranked = tagged.withColumn("_r", F.row_number().over(inner) - 1).join(counts, [*keys, "_bk"], "inner")
    out = ranked.withColumn(rank_col, (F.col("_off") + F.col("_r")).cast("bigint"))
    return out.drop("_h", "_bk", "_r", "_off", "_bits", *([] if by else ["_g"]))


def order_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (0-based), each row's place in ``order``, which must be a total order.

    Rows are sorted in ranges, one for each task, and only the ranges' sizes are summed up in one place.
    """
    checkpoint_root(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    # The id of a row is its task's number, shifted by 33 bits, plus its place there.
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    sizes = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_task", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.col("_at") - F.shiftleft("_task", 33) + F.col("_before")
    return placed.join(F.broadcast(sizes), "_task").withColumn(rank_col, place).drop("_at", "_task", "_before")


def stored_over_cores(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in at least as many partitions as there are cores.

    Small partitions are joined up by their bytes, which suits a single pass. Where many
    passes follow, as in training, a few partitions would leave most cores idle in each.
    """
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return stored if stored.rdd.getNumPartitions() >= cores else stored.repartition(cores).checkpoint()


def stratified_split(
    df: DataFrame, label: str, id_col: str, seed: int = 42, train: float = 0.8, validation: float = 0.1
) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') keeping label shares:
    per label with n rows, train takes floor(train * n + 0.5) rows,
    validation floor(validation * n + 0.5) and test the rest, in seeded hash
    order of the ids.

    The rows are read several times, so they are worked out once and stored first."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    ranked = hash_rank(df, [label], id_col, seed, "_rank")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumns(
        {
            "_ntr": F.floor(F.lit(train) * F.col("_n") + 0.5),
            "_nva": F.floor(F.lit(validation) * F.col("_n") + 0.5),
        }
    )
    joined = join_groups(ranked, sizes, [label], F.col("_rank"))
    split = (
        F.when(F.col("_rank") < F.col("_ntr"), "train")
        .when(F.col("_rank") < F.col("_ntr") + F.col("_nva"), "validation")
        .otherwise("test")
    )
    return joined.withColumn("split", split).drop("_rank", "_n", "_ntr", "_nva")


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, id_col: str | None = None,
                    buckets: int = 1024) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order`` (which must be
    a total order for a repeatable result), with ``rank`` 1..k.

    Three rounds keep every window small: the best k of each group within
    each input partition (bounded by the split size), then within hash
    buckets of those candidates, then over at most k * ``buckets``
    candidates per group. The result does not depend on how rows are
    partitioned, since each round keeps a superset of the final k.
    """
    by = list(by)
    key = F.col(id_col) if id_col else F.struct(*[F.col(c) for c in df.columns])
    local = df.withColumn("_pid", F.spark_partition_id())
    local = local.withColumn("_lr", F.row_number().over(Window.partitionBy(*by, "_pid").orderBy(*order)))
    local = local.where(F.col("_lr") <= k).drop("_lr", "_pid")
    tagged = local.withColumn("_bk", F.pmod(F.xxhash64(key), F.lit(buckets)))
    mid = tagged.withColumn("_lr", F.row_number().over(Window.partitionBy(*by, "_bk").orderBy(*order)))
    candidates = mid.where(F.col("_lr") <= k).drop("_lr", "_bk")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
