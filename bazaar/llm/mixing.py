"""Mixing sources to target weights with Efraimidis-Spirakis sampling.

Each source gets a share of all words. A share of more than the source has is met by
whole passes over it; what is left after them is drawn at random, good documents first
more often than not: a document's key is an exponential random number over its quality
weight, and those with the least keys are taken until the share is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.texts import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Keys are sorted into bins first, so many for each doubling; only one bin of each source is sorted document by
#: document. Whatever the quality weights, no bin holds much over a thousandth of a source.
BINS = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column, words: Column) -> Column:
    """From 1 for prose down to 1/11 for text with a symbol for every word."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return F.coalesce(1 / (1 + 10 * F.least(F.lit(1.0), symbols / F.greatest(words, F.lit(1)))), F.lit(1.0))


def key_bin(key: Column) -> Column:
    return F.floor(F.log2(F.greatest(key, F.lit(1e-20))) * BINS).cast("int")


def source_targets(sizes: DataFrame, source: str, weights: tuple[float, ...], epochs: int) -> DataFrame:
    """For rows of ``source`` and ``source_size``: add ``target``.

    Sources in code point order, null last, have ``weights`` in turn and share the sum of
    all sizes in proportion. None gets over ``epochs`` times its size; what it can't use
    goes to the others by weight, again and again. In closed form: ordered by size over
    weight, some first sources are full, and the rest split what those leave. One row for
    each source is all that is ordered here.
    """
    order = Window.orderBy(F.col(source).isNull(), F.col(source))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    limit = F.col("source_size") * F.lit(float(epochs))
    rows = sizes.withColumn("__weight", weight).withColumn("__limit", limit)
    by_room = Window.orderBy(F.col("__limit") / F.col("__weight"), F.col(source).isNull(), F.col(source))
    here, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(here), F.lit(0.0))
    rate = left / F.sum("__weight").over(after)  # words for each unit of weight, if the sources before are full
    rows = rows.withColumn("__rate", F.when(rate * F.col("__weight") <= F.col("__limit"), rate))
    # The first source that isn't full sets the rate for itself and all after it.
    common = F.first("__rate", ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, 0))
    target = F.coalesce(common * F.col("__weight"), F.col("__limit"))
    return rows.withColumn("target", F.least(target, F.col("__limit"))).drop("__weight", "__limit", "__rate")


def last_keys(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's draw ends: add to ``targets`` the last key ``__cut`` and the ``__share`` taken of its rows.

    Words are summed by bins of keys first, which tells the bin where the draw ends, and
    only that bin is put in order. ``__share`` is 0 or 1 unless repeated rows share the key.
    """
    same = F.col("k.__source").eqNullSafe(F.col("t.__source"))
    upto = Window.partitionBy("__source").orderBy("__bin")
    bins = keys.groupBy("__source", "__bin").agg(F.sum("__size").alias("__words")).withColumn("__upto", F.sum("__words").over(upto))
    ends = (
        bins.alias("k").join(targets.alias("t"), same).where("__upto > __rest")
        .groupBy("k.__source").agg(F.min(F.struct("__bin", (F.col("__upto") - F.col("__words")).alias("start"), "__rest")).alias("end"))
    )
    inside = keys.alias("k").join(ends.alias("t"), same & (F.col("k.__bin") == F.col("t.end.__bin")))
    each = inside.groupBy("k.__source", "__key").agg(
        F.sum("__size").alias("words"), F.count(F.lit(1)).alias("n"), F.first("end.start").alias("start"), F.first("end.__rest").alias("rest")
    )
    so_far = F.col("start") + F.sum("words").over(Window.partitionBy("__source").orderBy("__key"))
    share = F.round((F.col("rest") - (F.col("upto") - F.col("words"))) / F.col("words") * F.col("n")) / F.col("n")
    cuts = (
        each.withColumn("upto", so_far).where("upto > rest").withColumn("share", share)
        .groupBy("__source").agg(F.min(F.struct("__key", "share")).alias("cut"))
    )
    return targets.alias("t").join(cuts.alias("k"), same, "left").select(
        F.col("t.__source").alias("__of"), "source_size", "target", "__passes",
        F.coalesce("cut.__key", F.lit(float("inf"))).alias("__cut"), F.coalesce("cut.share", F.lit(1.0)).alias("__share"),
    )


def mix(
    docs: DataFrame,
    size: Column,
    weight: Column | None = None,
    identity: tuple[str, ...] = ("doc_id", "text"),
    source: str = "source",
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    epochs: int = 3,
) -> DataFrame:
    """Add to each row its ``source_size``, its source's ``target``, and ``copies``: how often the mix takes it.

    Whole passes over a source come first; the rest of its target is drawn from it once
    more, least keys first, and ends at the document that brings it nearest. Keys follow
    from the columns ``identity``, so reruns agree. Rows equal in all of them have one key;
    where a draw ends among such rows, a seeded random share of them is taken. A null
    ``size`` or one of 0 leaves nothing to take. A quality ``weight`` that is null or not
    above 0 counts as tiny. Existing columns of the new names are replaced.
    """
    new = ("source_size", "target", "copies")
    names = [c for c in docs.columns if c.lower() not in new]
    digits = F.xxhash64(F.lit("mix"), *(F.col(f"`{c}`") for c in identity))
    uniform = (F.shiftrightunsigned(digits, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    quality = F.lit(1.0) if weight is None else F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(1e-6))
    key = -F.log(uniform) / quality
    keys = stored(
        docs.select(F.col(f"`{source}`").alias("__source"), F.coalesce(size, F.lit(0)).cast("long").alias("__size"), key.alias("__key"))
    ).withColumn("__bin", key_bin(F.col("__key")))
    sizes = keys.groupBy("__source").agg(F.sum("__size").alias("source_size"))
    targets = source_targets(sizes, "__source", weights, epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(F.lit(1))
    targets = stored(
        targets.withColumn("__passes", passes.cast("int")).withColumn(
            "__rest", F.greatest(F.col("target") - F.col("__passes") * F.col("source_size"), F.lit(0.0))
        )
    )
    # Written out, the few rows of the sources have a known size, and the documents needn't move to meet them.
    cuts = stored(last_keys(keys, targets))
    drawn = F.when(F.col("__key") == F.col("__cut"), F.rand(7) < F.col("__share")).otherwise(F.col("__key") < F.col("__cut"))
    return (
        docs.select(*(F.col(f"`{c}`") for c in names), key.alias("__key"), F.col(f"`{source}`").alias("__source"))
        .join(cuts, F.col("__source").eqNullSafe(F.col("__of")))
        .withColumn("copies", F.col("__passes") + (drawn & (F.col("__passes") < epochs)).cast("int"))
        .select(*(F.col(f"`{c}`") for c in names), "source_size", "target", "copies")
    )
