"""Phrases whose words occur together more often than chance would have it.

A phrase is rare or frequent only over all documents, and there are far more rare ones
than can be counted. So phrases are dealt over hash groups, and each group keeps a
Misra-Gries summary: as many counters as its occurrences divided by the threshold, and one
more. When a merge of two summaries has too many, all are lowered until enough are gone.
That takes from no phrase more than the threshold, so every frequent one survives. Those
that are too rare even with all that was taken are left out, and the others' hashes go into a filter of fixed size, and a second pass counts what passes it
exactly; whatever else passes only costs time.

A phrase can only be frequent if all shorter phrases inside it are. So words come first,
then pairs of words that passed, then longer phrases of pairs that passed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions.stats import join_groups
from bazaar.llm.language import UNKNOWN
from bazaar.llm.texts import limit_batches, slices, stored
from bazaar.operators.sampling import top_k_per_group

LEAST, LONGEST, TOP = 100, 5, 2000
#: Sizes of phrases that are searched together, each time among those whose parts passed before.
LEVELS = ((1,), (2,), tuple(range(3, LONGEST + 1)))
#: Summaries, one for each group of hashes. With a threshold of 100, a trillion phrases need ten million counters in each.
GROUP_BITS = 10
#: The filter's bits. With more survivors than a tenth of these it lets through more that isn't frequent.
FILTER_BITS = 27
#: Phrases that a task collects before it sends them on.
TOGETHER = 4_000_000
#: Phrases whose counts a task adds up before it sends them on.
COUNTED = 250_000
#: Words whose hashes a task remembers.
REMEMBERED = 1_000_000

#: A-Z in lower case, tabs as spaces, and one byte for all marks that end a piece.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)
#: Stands between pieces; never part of UTF-8.
END = b"\xff"


def words_of(texts: list[bytes]) -> list[bytes]:
    """All words in order, with ``END`` after each piece."""
    return b"\n".join([*texts, b""]).translate(FOLDED).replace(b"\n", b" \xff ").split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread out the bits of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def phrase_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For sizes 1, 2, ... the hash of the phrase that begins at each word; 0 where a piece ends within it.

    ``words`` holds the words' hashes, and 0 where a piece ends.
    """
    found = [words]
    for size in range(2, longest + 1):
        before, last = found[-1][:-1], words[size - 1 :]
        found.append(np.where((before != 0) & (last != 0), mixed(before * np.uint64(3) + last) | np.uint64(1), np.uint64(0)))
    return found


def passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash is in the filter."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def whole(hashes: list[np.ndarray], size: int, part: int, bits: np.ndarray) -> np.ndarray:
    """Where phrases of ``size`` words begin all of whose parts of ``part`` words pass."""
    fits = hashes[size - 1] != 0
    if part:
        good = passes(hashes[part - 1], bits)
        for first in range(size - part + 1):
            fits &= good[first : first + len(fits)]
    return np.flatnonzero(fits)


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def merge_summaries(a: tuple, b: tuple, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of two: at most ``capacity`` keys, their counts, and by how much these may be too low."""
    lowered = a[2] + b[2]
    keys, counts = counted(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]))
    if len(keys) > capacity:
        least = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
        counts, lowered = counts - least, lowered + least
    return keys[counts > 0], counts[counts > 0], lowered


def packed(keys: np.ndarray) -> bytes:
    """32-bit keys, most of them in order, by their differences: the bytes of these, highest first, pack well."""
    steps = np.diff(keys, prepend=np.uint32(0)).astype(">u4")
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(">u4").ravel(), dtype=np.uint32)


class Reader:
    """Numbers and hashes of words for one task."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}

    def number(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, the same only for the same word; 0 for ``END``."""
        if len(self.numbers) > REMEMBERED or not self.numbers:
            self.numbers, self.hashes = {END: 0}, np.zeros(1, np.uint64)
        new = set(words).difference(self.numbers)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh3_64_intdigest, new), np.uint64, len(new)))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
        """For some texts of one language at a time: it, the words in order, their numbers, and their hashes in it."""
        for batch in batches:
            for language in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), language)).column("text").cast(pa.binary())
                own = np.uint64(xxhash.xxh3_64_intdigest(language))
                for first, last in slices(texts):
                    words = words_of(texts.slice(first, last - first).to_pylist())
                    numbers = self.number(words)
                    hashes = mixed(self.hashes[numbers] ^ own) | np.uint64(1)
                    yield language, words, numbers, np.where(numbers == 0, np.uint64(0), hashes)


def phrases_at(numbers: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases of ``size`` words that begin ``at`` some places: the first place of each distinct one, and its count."""
    phrase = numbers[at]
    for next_word in range(1, size):
        phrase = np.unique(phrase * (numbers.max() + 1) + numbers[at + next_word], return_inverse=True)[1]
    _, first, counts = np.unique(phrase, return_index=True, return_counts=True)
    return at[first], counts


def _filter(docs: DataFrame, sizes: tuple[int, ...], bits: np.ndarray, least: int) -> np.ndarray:
    """``bits`` with all frequent phrases of the given sizes added, among those whose longest known parts pass."""
    known = docs.sparkSession.sparkContext.broadcast(bits)

    def send(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Each group's distinct hashes with their counts, and before them how many occurrences these are."""
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        cuts = np.searchsorted(found, np.arange(1 << GROUP_BITS, dtype=np.uint64) << np.uint64(64 - GROUP_BITS))
        ends, totals = np.append(cuts[1:], len(found)), np.append(0, np.cumsum(counts))
        some = np.flatnonzero(ends > cuts)
        rows = [(int(g), int(totals[ends[g]] - totals[cuts[g]]), None, None) for g in some]
        for g in some:
            part, many = found[cuts[g] : ends[g]], counts[cuts[g] : ends[g]]
            # Most counts are 1, so only the others are sent.
            order = np.argsort(many == 1, kind="stable")
            # The group is known from the row, so the hash goes on below its bits, and 32 of these are enough to tell phrases apart.
            short = (part[order] << np.uint64(GROUP_BITS) >> np.uint64(32)).astype(np.uint32)
            rows.append((int(g), 0, packed(short), many[order][: np.count_nonzero(many > 1)].astype("<u4").tobytes()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["group", "mass", "keys", "counts"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for *_, words in Reader().read(batches):
            hashes = phrase_hashes(words, max(sizes))
            for n in sizes:
                held.append(hashes[n - 1][whole(hashes, n, min(sizes) - 1, known.value)])
                size += len(held[-1])
            if size >= TOGETHER:
                yield from send(held)
                held, size = [], 0
        if size:
            yield from send(held)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each group's rows follow each other, those with its mass first."""
        group, capacity, empty = None, 0, (np.zeros(0, np.uint32), np.zeros(0, np.int64), 0)
        summary = empty

        def survivors() -> Iterator[pa.RecordBatch]:
            part = np.zeros(1 << FILTER_BITS - GROUP_BITS, np.uint8)
            keys, counts, lowered = summary
            part[keys[counts + lowered >= least] >> np.uint32(32 + GROUP_BITS - FILTER_BITS)] = 1
            yield pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([np.packbits(part, bitorder="little").tobytes()])], names=["group", "bits"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["group"] != group:
                    if group is not None:
                        yield from survivors()
                    group, mass, summary = row["group"], 0, empty
                if row["keys"] is None:
                    mass += row["mass"]
                    capacity = mass // least + 1
                    continue
                keys, more = unpacked(row["keys"]), np.frombuffer(row["counts"], "<u4").astype(np.int64)
                counts = np.append(more, np.ones(len(keys) - len(more), np.int64))
                summary = merge_summaries(summary, (keys, counts, 0), capacity)
        if group is not None:
            yield from survivors()

    sent = docs.mapInArrow(collect, "group int, mass long, keys binary, counts binary")
    dealt = sent.repartition("group").sortWithinPartitions("group", F.col("keys").isNotNull())
    bits = bits.copy()
    width = len(bits) >> GROUP_BITS
    for row in dealt.mapInArrow(summarise, "group int, bits binary").toLocalIterator():
        bits[row.group * width : (row.group + 1) * width] |= np.frombuffer(row.bits, np.uint8)
    return bits


def phrase_counts(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each phrase that passes the filter occurs, by ``lang``; a null phrase has the number of all words.

    Counts are added up over all texts, and sent on only when there are many.
    """
    held: defaultdict[str, Counter] = defaultdict(Counter)

    def send() -> Iterator[pa.RecordBatch]:
        for language, counts in held.items():
            sizes = [0 if phrase is None else phrase.count(b" ") + 1 for phrase in counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(counts)), pa.array(list(counts), pa.binary()), pa.array(sizes, pa.int32()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "phrase", "size", "n"],
            )
        held.clear()

    for language, words, numbers, word_hashes in Reader().read(batches):
        counts = held[language]
        counts[None] += int(np.count_nonzero(numbers))
        for size, hashes in enumerate(phrase_hashes(word_hashes, LONGEST), 1):
            at, many = phrases_at(numbers, np.flatnonzero((hashes != 0) & passes(hashes, bits)), size)
            for i, n in zip(at.tolist(), many.tolist()):
                counts[b" ".join(words[i : i + size])] += n
        if sum(map(len, held.values())) > COUNTED:
            yield from send()
    yield from send()


def _count(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """The same over all tasks."""
    known = docs.sparkSession.sparkContext.broadcast(bits)
    rows = docs.mapInArrow(lambda batches: phrase_counts(batches, known.value), "lang string, phrase binary, size int, n long")
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of up to ``LONGEST`` words that occurs ``least`` times in a ``lang``, with its ``size`` and exact count ``n``.

    A row with a null phrase and size 0 has the number of all words of its language.
    """
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for sizes in LEVELS:
        bits = _filter(docs, sizes, bits, least)
    return _count(docs, bits).where((F.col("n") >= least) | F.col("phrase").isNull())


@F.pandas_udf(T.LongType())
def attraction(a: pd.Series, n: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
    """How much more often two parts meet than by chance, in thousandths; Python's numbers don't overflow."""
    return pd.Series([1000 * a * n // (l * r) for a, n, l, r in zip(*(c.tolist() for c in (a, n, left, right)))], dtype="int64")


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two to five words that occur at least ``least`` times, best first.

    Texts are read in lower case (A-Z only) and cut at punctuation marks and line ends;
    phrases don't go beyond a cut. With ``a`` occurrences of the phrase, ``l`` and ``r`` of
    its parts and ``n`` words in the language, the score is ``1000 * a * n / (l * r)``,
    rounded down, for the cut into two parts where it is lowest (the first of equal ones).
    A phrase is left out if a longer one with as many occurrences contains it. Ties in the
    score go by ``a``, then by the phrase's bytes.

    Null texts have no words, and a null language counts as ``und``. Repeated rows count
    each time. Without a frequent phrase the result is empty.
    """
    rows = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit(UNKNOWN)).alias("lang"))
    limit_batches(rows)
    found = stored(frequent_phrases(rows, least))
    phrases = found.where("size > 1").withColumn("words", F.split("phrase", " "))
    longer = phrases.where("size > 2").withColumn("inner", F.explode(F.expr("sequence(2, size - 1)")))
    longer = longer.withColumn("first", F.explode(F.expr("sequence(1, size - inner + 1)")))
    inner = F.array_join(F.slice("words", F.col("first"), F.col("inner")), " ").alias("phrase")
    longer = longer.groupBy("lang", inner).agg(F.max("n").alias("outer"))
    phrases = phrases.join(longer, ["lang", "phrase"], "left").where("outer is null or outer < n")
    cuts = phrases.select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "words", "size"
    ).withColumns({
        "left": F.array_join(F.slice("words", F.lit(1), F.col("k")), " "),
        "right": F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " "),
    })
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    totals = found.where("size = 0").select("lang", F.col("n").alias("n"))
    cuts = join_groups(cuts, totals, ["lang"], F.col("phrase")).withColumn("score", attraction("a", "n", "l", "r"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    scored = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
