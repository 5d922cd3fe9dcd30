"""Finding benchmark items in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words. A document holds a window only if
it holds all of its shingles (runs of up to three words), so it is enough to look for
one of them, and the rarest gives the fewest candidates: with full containment that
one shingle is the whole prefix of the usual prefix filter. Each match is placed by
the shingle's position in the window, must fit into the document, and is then compared
word by word.

The benchmark is the query set: its blocks, of bounded size, go to every task, and the
documents stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.texts import limit_batches, map_texts, slices

#: Bytes that separate words, once A-Z is lower case: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
SHINGLE = 3
#: Word numbers take so many bits, so three fit into 64.
WORD_BITS = 21
#: A block of the benchmark ends once it has so many bytes of text. It can't hold more words than have numbers.
BLOCK_BYTES = 2_000_000
#: Candidates compared at once.
COMPARED = 200_000


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(TO_SPACE).split()


@dataclass
class Windows:
    """Distinct windows of some items. Words are numbered from 1; 0 pads short windows."""

    numbers: dict[bytes, int]
    words: np.ndarray  # windows x longest window
    sizes: np.ndarray
    items: list[list[str]]  # of each window
    shingles: np.ndarray | None = None  # sorted distinct shingles
    prefix: np.ndarray | None = None  # the shingle looked for, of each window in order
    window: np.ndarray | None = None  # these windows
    offset: np.ndarray | None = None  # where the shingle lies in them


def codes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` words along the last axis; 0 where one isn't known."""
    n = numbers.shape[-1] - size + 1
    if n <= 0:
        return np.zeros((*numbers.shape[:-1], 0), dtype=np.int64)
    total, known = np.zeros((*numbers.shape[:-1], n), dtype=np.int64), True
    for i in range(size):
        part = numbers[..., i : i + n].astype(np.int64)
        total, known = (total << WORD_BITS) | part, known & (part > 0)
    return np.where(known, total, 0)


def windows_of(items: list[tuple[str | None, bytes]], size: int) -> Windows:
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        row = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for at in range(max(1, len(row) - size + 1) if row else 0):
            holders = found.setdefault(tuple(row[at : at + size]), set())
            if item is not None:
                holders.add(item)
    words = np.zeros((len(found), size), dtype=np.int32)
    for i, row in enumerate(found):
        words[i, : len(row)] = row
    sizes = np.array([len(row) for row in found], dtype=np.int64)
    result = Windows(numbers, words, sizes, [sorted(x) for x in found.values()])
    result.shingles = np.unique(np.concatenate([codes_of_windows(result, k).ravel() for k in (1, 2, 3)] + [np.zeros(1, np.int64)]))
    return result


def codes_of_windows(windows: Windows, size: int) -> np.ndarray:
    """Shingles of the windows that use this shingle length: three words, or all of a shorter window."""
    chosen = windows.words[np.minimum(windows.sizes, SHINGLE) == size]
    return codes(chosen, size)


def numbered(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, a 0 after each text, and where each text begins."""
    rows, starts, total = [], [0], 0
    get = numbers.get
    for text in texts:
        words = words_of(text)
        rows.append(np.fromiter((get(w, 0) for w in words), dtype=np.int32, count=len(words)))
        rows.append(np.zeros(1, dtype=np.int32))
        total += len(words) + 1
        starts.append(total)
    return np.concatenate(rows), np.array(starts, dtype=np.int64)


def matches(found: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``found`` whose number is in the sorted ``sought``, and where it is there first."""
    at = np.flatnonzero(found)
    place = np.searchsorted(sought, found[at])
    hit = (place < len(sought)) & (sought[np.minimum(place, len(sought) - 1)] == found[at])
    return at[hit], place[hit]


def shingle_counts(docs: DataFrame, text: str, block: Windows) -> np.ndarray:
    """How often each shingle of the block occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast((block.numbers, block.shingles))
    sizes = sorted(set(np.minimum(block.sizes, SHINGLE).tolist()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, shingles = shared.value
        total = np.zeros(len(shingles), dtype=np.int64)
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for first, last in slices(texts):
                row, _ = numbered(texts.slice(first, last - first).to_pylist(), numbers)
                for size in sizes:
                    total += np.bincount(matches(codes(row, size), shingles)[1], minlength=len(shingles))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    rows = docs.select(F.col(f"`{text}`")).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    result = np.zeros(len(block.shingles), dtype=np.int64)
    for row in rows.toLocalIterator():
        result[row.at] = row.n
    return result


def choose_prefixes(block: Windows, counts: np.ndarray) -> None:
    """Give each window its rarest shingle."""
    prefix, offset = np.zeros(len(block.sizes), np.int64), np.zeros(len(block.sizes), np.int64)
    for size in (1, 2, 3):
        rows = np.flatnonzero(np.minimum(block.sizes, SHINGLE) == size)
        if len(rows):
            each = codes(block.words[rows], size)
            rarity = np.where(each > 0, counts[np.searchsorted(block.shingles, each)], np.iinfo(np.int64).max)
            offset[rows] = rarity.argmin(axis=1)
            prefix[rows] = each[np.arange(len(rows)), offset[rows]]
    order = np.argsort(prefix, kind="stable")
    block.prefix, block.window, block.offset = prefix[order], order, offset[order]


def occurrences(row: np.ndarray, block: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows occur in the row of word numbers, and which."""
    for size in sorted(set(np.minimum(block.sizes, SHINGLE).tolist())):
        found = codes(row, size)
        at, first = matches(found, block.prefix)
        many = np.searchsorted(block.prefix, found[at], side="right") - first
        ends = np.cumsum(many)
        done = 0
        while done < len(at):
            upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + COMPARED, side="right")))
            n = many[done:upto]
            entry = np.repeat(first[done:upto] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            window = block.window[entry]
            start = np.repeat(at[done:upto], n) - block.offset[entry]
            fits = (start >= 0) & (start + block.sizes[window] <= len(row))
            start, window = start[fits], window[fits]
            columns = np.arange(block.words.shape[1])
            wanted = block.words[window]
            there = row[np.minimum(start[:, None] + columns, len(row) - 1)]
            same = ((there == wanted) | (columns >= block.sizes[window][:, None])).all(axis=1)
            yield start[same], window[same]
            done = upto


def find_in(texts: list[bytes | None], block: Windows) -> list[list]:
    """Words of each text, positions of those inside a window of the block, and the items found."""
    row, starts = numbered(texts, block.numbers)
    hit, items = np.zeros(len(row), dtype=bool), [set() for _ in texts]
    for start, window in occurrences(row, block):
        edges = np.zeros(len(row) + 1, dtype=np.int64)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + block.sizes[window], -1)
        hit |= np.cumsum(edges)[:-1] > 0
        document = np.searchsorted(starts, start, side="right") - 1
        for d, w in set(zip(document.tolist(), window.tolist())):
            items[d].update(block.items[w])
    at = np.flatnonzero(hit)
    document = np.searchsorted(starts, at, side="right") - 1
    positions = np.split(at - starts[document], np.searchsorted(document, np.arange(1, len(texts))))
    return [np.diff(starts) - 1, positions, [sorted(x) for x in items]]


def blocks_of(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[Windows]:
    """The items' windows, block by block; at least one block, which may be empty."""
    rows = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col(f"`{text}`").cast("binary").alias("text"))
    block, held, first = [], 0, True
    for row in rows.where("text is not null").distinct().toLocalIterator():
        block.append((row.item, bytes(row.text)))
        held += len(row.text)
        if held >= BLOCK_BYTES:
            yield windows_of(block, size)
            block, held, first = [], 0, False
    if block or first:
        yield windows_of(block, size)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = 10,
    keep_text: bool = False,
) -> DataFrame:
    """Add to each row of ``docs`` its ``n_words``, ``n_hit`` and the ``items`` found in it.

    An item is found if any ``size`` consecutive words of it occur in the document, or
    all its words if it has fewer. ``n_hit`` counts the document's words inside such
    windows, once each. Case (of A-Z) and ASCII punctuation don't matter. Null texts have
    no words; items without words are never found, and one without an id counts as hit
    but isn't listed. An empty benchmark finds nothing. ``docs`` is read twice for each
    block of the benchmark: to count shingles, and to find windows.
    """
    limit_batches(docs)
    context, hits, found = docs.sparkSession.sparkContext, [], []
    result = docs
    for number, block in enumerate(blocks_of(benchmark, item, item_text, size)):
        choose_prefixes(block, shingle_counts(docs, text, block) if len(block.sizes) else np.zeros(1, np.int64))
        shared = context.broadcast(block)
        hits.append(f"__hits_{number}")
        found.append(f"__items_{number}")
        fields = [
            T.StructField("n_words", T.LongType()),
            T.StructField(hits[-1], T.ArrayType(T.IntegerType())),
            T.StructField(found[-1], T.ArrayType(T.StringType())),
        ]
        result = map_texts(result, fields, lambda texts, b=shared: find_in(texts, b.value), text, keep_text=True)
    if not keep_text:
        result = result.drop(text)
    n_hit = F.size(F.array_distinct(F.concat(*hits))).cast("long")
    items = F.array_sort(F.array_distinct(F.concat(*found)))
    return result.withColumn("n_hit", n_hit).withColumn("items", items).drop(*hits, *found)
