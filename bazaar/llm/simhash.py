"""Near duplicates by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints are linked if at most three of their 64 bits differ. Comparing all
of them is out of the question, and so is storing every fingerprint within three bits
(43,745 for each). Instead both sides go half the way: each fingerprint emits all its
variants within one bit, and near fingerprints meet on a common variant. That covers
two differing bits. For the third, the bits are split into three interleaved groups
and one group is hidden at a time: some choice hides at least one of the differing
bits, and the others meet as before. That makes 131 variants for each fingerprint.
Those that meet are then compared in full.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.components import connected_components
from bazaar.llm.texts import map_texts, stored

SEED = 42
BITS = 64
#: Half of the greatest distance, rounded down: bits in which a variant differs.
HALF = 1
MAX_DISTANCE = 3
#: One bit of each byte: eight counters side by side, good for 255 numbers.
LANES = np.uint64(0x0101010101010101)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def shingles(text: bytes | None, size: int) -> list[bytes]:
    """All runs of ``size`` words, repeats included; a shorter text is one run, one without words none."""
    words = (text or b"").lower().split()  # both know ASCII only
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    """Signed 64-bit fingerprints; 0 for a text without words."""
    runs = [shingles(text, size) for text in texts]
    counts = np.array([len(r) for r in runs], dtype=np.int64)
    result = np.zeros(len(texts), dtype=np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return result.view(np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in chain.from_iterable(runs)), dtype=np.uint64, count=counts.sum())
    # Blocks of at most 255 hashes, each within one text.
    blocks = -(-counts[full] // 255)
    first_block = np.cumsum(blocks) - blocks
    starts = np.repeat(np.cumsum(counts)[full] - counts[full], blocks)
    starts += 255 * (np.arange(blocks.sum()) - np.repeat(first_block, blocks))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
        each = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        ones = np.add.reduceat(each, first_block, axis=0)
        for byte in range(8):
            over = 2 * ones[:, byte] > counts[full]
            result[full] |= over.astype(np.uint64) << np.uint64(8 * byte + bit)
    return result.view(np.int64)


def variant_masks(groups: int = 3) -> list[tuple[int, int, int]]:
    """For each hidden group: its number, the mask of the bits left, and a bit to flip (0: none)."""
    rows = []
    for group in range(groups):
        visible = [b for b in range(BITS) if b % groups != group]
        mask = _signed(sum(1 << b for b in visible))
        rows += [(group, mask, flip) for flip in (0, *(_signed(1 << b) for b in visible))]
    return rows


def near_fingerprints(values: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct 64-bit numbers, column ``fingerprint``, that differ in one to three bits."""
    moves = ", ".join(f"struct({g} as g, {m}L as m, {x}L as x)" if x != -(1 << 63) and m != -(1 << 63) else
                      f"struct({g} as g, {m}L as m, shiftleft(1L, 63) as x)" for g, m, x in variant_masks())
    emitted = (
        values.select("fingerprint", F.explode(F.expr(f"array({moves})")).alias("move"))
        .selectExpr("fingerprint", "move.g as hidden", "(fingerprint & move.m) ^ move.x as variant", "move.x as flip")
    )
    # Each pair passes once for each hidden group: of two that meet on several variants, the flips decide.
    meet = (
        (F.col("l.hidden") == F.col("r.hidden"))
        & (F.col("l.variant") == F.col("r.variant"))
        & (F.col("l.fingerprint") < F.col("r.fingerprint"))
        & ((F.col("l.flip") < F.col("r.flip")) | ((F.col("l.flip") == 0) & (F.col("r.flip") == 0)))
        & (F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= MAX_DISTANCE)
    )
    # The variants take over a hundred times the space of the table they come from, which may look small enough to broadcast.
    pairs = emitted.alias("l").join(emitted.hint("merge").alias("r"), meet)
    return pairs.select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b")).distinct()


def _grouped(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``__key``, ``__digest`` of the text, ``fingerprint`` and ``component_id`` of each row."""
    fields = [T.StructField("fingerprint", T.LongType())]
    rows = docs.select(
        F.col(f"`{key}`").alias("__key"), F.xxhash64(f"`{text}`").alias("__digest"), F.col(f"`{text}`").alias("__text")
    )
    rows = stored(map_texts(rows, fields, lambda texts: [fingerprints(texts, size)], "__text"))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("__key").alias("least")))
    components = connected_components(near_fingerprints(distinct.select("fingerprint")))
    named = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(named.join(least, "component").select("fingerprint", "component", "component_id"))
    return rows.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """For each row of ``docs``: ``key``, ``fingerprint`` and ``component_id``.

    The fingerprint holds the majority bits of the hashes of all runs of ``size``
    words. Rows belong together if a chain of fingerprints, each within three bits of
    the next, leads from one to the other; ``component_id`` is the least key among
    them. Equal fingerprints are one from the start, so copies never form pairs.
    Texts without words, null ones too, share the fingerprint 0. A null key takes part
    but is never the least one, unless there is no other.
    """
    return _grouped(docs, key, text, size).select(F.col("__key").alias(key), "fingerprint", "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, less their near duplicates.

    Of each group the row with the least key stays. Where several rows have that key,
    the hash of the text decides, and one of several equal texts stays. Null keys come last.
    """
    rank = F.struct(F.col("__key").isNull().alias("none"), F.col("__key").alias("key"), F.col("__digest").alias("digest"))
    first = _grouped(docs, key, text, size).groupBy("component").agg(F.min(rank).alias("first"))
    chosen = first.select(F.col("first.key").alias("__key"), F.col("first.digest").alias("__digest"))
    at, digest = F.col(f"`{key}`"), F.xxhash64(f"`{text}`")
    kept = docs.withColumn("__at", at).withColumn("__text_digest", digest)
    kept = kept.join(chosen, F.col("__at").eqNullSafe(F.col("__key")) & (F.col("__text_digest") == F.col("__digest")), "left_semi")
    return kept.dropDuplicates(["__at", "__text_digest"]).drop("__at", "__text_digest")
