"""Token ids in compact files: frequent ids are short.

Ids are renumbered by how often they occur in the whole corpus. A number takes one to
four bytes; how many is told by two bits each in separate control bytes, so that a
reader looks four lengths up at once and gathers the data bytes without branching.

A file is Parquet with one row for each document: its key, ``place`` (rows ascend by it
within and across files), ``n_tokens``, ``control`` and ``data``. The table ``ranks``
beside it has the token id of each number. Spark commits the files whole, on any store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.llm.texts import limit_batches, map_texts
from bazaar.llm.vocabulary import encoder_of, rows_of
from bazaar.session import checkpoint_root

#: For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


@dataclass
class TokenFiles:
    documents: str
    ranks: str


def pack(numbers: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each document; ``counts`` tells how many of the numbers are its own."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    quads = -(-counts // 4)
    ends = np.cumsum(quads)
    codes = np.zeros(4 * quads.sum(), dtype=np.uint8)
    codes[rows_of(counts, 4 * (ends - quads))] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()
    data_ends = np.append(0, np.cumsum(extra.astype(np.int64) + 1))[np.cumsum(counts)]
    return cut(control, ends), cut(data, data_ends)


def cut(whole: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return [whole[a:b] for a, b in zip([0, *ends], ends)]


def unpack(control: list[bytes], data: list[bytes], counts: np.ndarray) -> np.ndarray:
    """The numbers of all documents, one after another."""
    quads = np.fromiter(map(len, control), np.int64, len(control))
    lengths = LENGTHS[np.frombuffer(b"".join(control), np.uint8)].ravel()
    lengths = lengths[rows_of(counts, 4 * (np.cumsum(quads) - quads))]
    stream = np.frombuffer(b"".join(data) + bytes(4), np.uint8)
    starts = np.cumsum(lengths) - lengths
    numbers = stream[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        numbers[longer] |= stream[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def _number_type(definition: str, end_id: int) -> str:
    """Two bytes for each id on the way to the files where that is enough, else four."""
    rules = json.loads(definition)
    ids = [end_id, *rules["model"]["vocab"].values(), *(t["id"] for t in rules.get("added_tokens", []))]
    return "<u2" if max(ids) < 1 << 16 else "<u4"


def _encoded(docs: DataFrame, key: str, text: str, definition: str, end_id: int, kind: str) -> DataFrame:
    """``__key`` and the document's ``ids``, the end id included, as numbers of type ``kind``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(texts: list[bytes | None]) -> list[list[bytes]]:
        ids, counts = encoder_of(shared.value).encode(texts)
        closed = np.insert(ids.astype(kind), np.cumsum(counts), end_id)
        return [cut(closed.tobytes(), closed.itemsize * np.cumsum(counts + 1))]

    rows = docs.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{text}`").alias("__text"))
    return map_texts(rows, [T.StructField("ids", T.BinaryType())], encode, "__text")


def _ranks(encoded: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``rank`` for every id that occurs: 0 for the most frequent. Never longer than the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))


def write_tokens(
    docs: DataFrame, definition: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> TokenFiles:
    """Encode every text and write the files below ``folder``, a new one, in ascending order of ``key``.

    ``definition`` is the content of a tokenizers JSON file. Each document ends with
    ``end_id``; a null or empty text is only that. Null keys come first, and rows with
    equal keys follow each other in any order. Texts are encoded once: the ids are
    written out, counted, and renumbered in a second pass.
    """
    spark = docs.sparkSession
    files = TokenFiles(f"{folder}/documents", f"{folder}/ranks")
    kind = _number_type(definition, end_id)
    encoded = _encoded(docs, key, text, definition, end_id, kind)
    encoded.write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.schema(encoded.schema).parquet(f"{folder}/encoded")
    _ranks(encoded, kind).write.parquet(files.ranks)
    table = spark.read.parquet(files.ranks).toPandas()
    ranks = np.zeros(int(table["id"].max()) + 1 if len(table) else 1, dtype=np.uint32)
    ranks[table["id"].to_numpy(dtype=np.int64)] = table["rank"].to_numpy()
    shared = spark.sparkContext.broadcast(ranks)

    def shorten(rows: list[bytes | None]) -> list:
        counts = np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(kind).itemsize
        return [counts, *pack(shared.value[np.frombuffer(b"".join(rows), kind)], counts)]

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("control", T.BinaryType()),
        T.StructField("data", T.BinaryType()),
    ]
    # The second column spreads rows that share a key.
    ordered = (
        encoded.withColumn("__tie", F.rand(1)).repartitionByRange("__key", "__tie").sortWithinPartitions("__key", "__tie")
        .select("__key", F.monotonically_increasing_id().alias("place"), "ids")
    )
    packed = map_texts(ordered, fields, shorten, "ids").withColumnRenamed("__key", key)
    packed.write.option("compression", "zstd").parquet(files.documents)
    return files


def read_tokens(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """The files' documents: their key, ``place``, ``n_tokens`` and ``ids`` as little-endian 32-bit numbers."""
    table = spark.read.parquet(files.ranks).toPandas().sort_values("rank")
    shared = spark.sparkContext.broadcast(table["id"].to_numpy(dtype="<u4"))
    rows = spark.read.parquet(files.documents)
    limit_batches(rows)
    key = rows.columns[0]

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                counts = batch.column("n_tokens").to_numpy()
                numbers = unpack(batch.column("control").to_pylist(), batch.column("data").to_pylist(), counts)
                ids = cut(shared.value[numbers].tobytes(), 4 * np.cumsum(counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column("place"), batch.column("n_tokens"), pa.array(ids, pa.binary())],
                    names=[key, "place", "n_tokens", "ids"],
                )

    schema = T.StructType([*rows.select(key, "place", "n_tokens").schema.fields, T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(restore, schema)


def with_starts(rows: DataFrame, files: TokenFiles | None = None) -> DataFrame:
    """Add ``start``, the number of ids before each row's, to rows with ``place`` and ``n_tokens``.

    Places carry the number of the part that wrote them, so parts are summed on their own
    and only their totals, one for each, are put in one order. Where ``rows`` are all
    documents of ``files``, these tell the totals without unpacking any ids again.
    """
    sizes = rows.sparkSession.read.parquet(files.documents).select("place", "n_tokens") if files else rows
    rows, sizes = (r.withColumn("__part", F.shiftright("place", 33)) for r in (rows, sizes))
    inside = Window.partitionBy("__part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("__part").agg(F.sum("n_tokens").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    start = F.col("__before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return rows.join(parts, "__part").withColumn("start", start).drop("__part", "__before")


def new_folder(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
