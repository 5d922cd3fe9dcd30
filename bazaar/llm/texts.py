"""Running a function over the texts of a table, batch by batch."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import checkpoint_root

#: Batches that pass between Spark and Python hold about this many bytes at most, or one row.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts handled together hold about this many bytes, however many rows a batch has.
SLICE_BYTES = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below the session's checkpoint folder and read it back.

    Cuts the lineage: what follows never repeats the work, also after executors
    are lost, and sees the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold at most ``limit`` bytes, or one row."""
    ends = np.cumsum(lengths(texts))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, last
        first = last


def lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; none for null."""
    return np.asarray(pc.fill_null(pc.binary_length(texts.cast(pa.binary())), 0)).astype(np.int64)


def limit_batches(df: DataFrame) -> None:
    """Lower the session's limit on the bytes of a batch, so that long texts don't add up to large ones.

    Results never depend on it. A lower limit that is already set stays.
    """
    conf = df.sparkSession.conf
    if int(conf.get(BATCH_SETTING).rstrip("b")) > BATCH_BYTES:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_texts(
    df: DataFrame,
    fields: list[T.StructField],
    function: Callable[[list[bytes | None]], list],
    text: str = "text",
    keep_text: bool = False,
) -> DataFrame:
    """Add columns that ``function`` computes from the column ``text``.

    ``function`` gets the UTF-8 texts of some rows and returns one sequence of
    values for each of ``fields``. Columns of ``df`` that have the name of a new
    one are replaced, as ``withColumn`` does. Rows never leave their partition,
    and nothing is held longer than a batch.
    """
    limit_batches(df)
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new and (keep_text or c != text)]
    at = kept.index(text) if text in kept else len(kept)
    sent = df.select(*(F.col(f"`{c}`") for c in kept), *([] if at < len(kept) else [F.col(f"`{text}`")]))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in sent.schema.fields[: len(kept)]] + fields)
    kinds = [arrow_type(f.dataType) for f in fields]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary())
            for first, last in slices(texts):
                part = batch.slice(first, last - first)
                made = function(texts.slice(first, last - first).to_pylist())
                columns = [part.column(i) for i in range(len(kept))]
                columns += [pa.array(v, type=k) for v, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        pa.default_memory_pool().release_unused()

    return sent.mapInArrow(over, schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.BooleanType: pa.bool_(),
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
    }[type(kind)]
