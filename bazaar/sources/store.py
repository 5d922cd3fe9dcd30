"""Writing tables and CSV exports, and reading them back.

Jobs store results as Parquet (or CSV where a downstream tool needs text)
under the session's output root. Writes replace the target folder; a reader
always sees a complete table because Spark commits a folder only after every
task has finished.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The one timestamp and date layout of every text file the jobs write.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# CSV dialects: separator, quoting, escaping and null marking.
# "quoted": every field quoted, quotes doubled; null is written \N and empty
#   text "", so the two stay apart.
# "escaped": every field quoted, with backslash escapes.
# "decimal_comma": ';'-separated text whose numbers carry a decimal comma
#   (numbers are pre-rendered as text, see cleaning.decimal_comma_text).
DIALECTS = {
    "quoted": {"sep": ",", "quoteAll": "true", "quote": '"', "escape": '"', "nullValue": "\\N"},
    "quoted_semicolon": {"sep": ";", "quoteAll": "true", "quote": '"', "escape": '"', "nullValue": "\\N"},
    "escaped": {"sep": ",", "quoteAll": "true", "quote": '"', "escape": "\\", "nullValue": "\\N"},
    "decimal_comma": {"sep": ";", "quote": '"', "escape": '"', "nullValue": "\\N"},
    "plain": {"sep": ",", "quote": '"', "escape": '"'},
}


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, dialect: str = "quoted", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as headed UTF-8 CSV in a named dialect, one file per task."""
    options = dict(DIALECTS[dialect])
    options.update(
        {
            "header": "true",
            "encoding": "UTF-8",
            "timestampNTZFormat": TS_FORMAT,
            "timestampFormat": TS_FORMAT,
            "dateFormat": DATE_FORMAT,
            "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
    )
    writer = df.write.mode("overwrite").options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, dialect: str = "quoted") -> DataFrame:
    """Read CSV written by :func:`write_csv`. Fields may span lines, so
    ``multiLine`` is on; Spark then reads whole files per task, which is why
    writers produce many part files."""
    options = dict(DIALECTS[dialect])
    options.pop("quoteAll", None)
    options.update(
        {
            "header": "true",
            "encoding": "UTF-8",
            "multiLine": "true",
            "timestampNTZFormat": TS_FORMAT,
            "timestampFormat": TS_FORMAT,
            "dateFormat": DATE_FORMAT,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "mode": "FAILFAST",
        }
    )
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def merge_new_keys(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Insert into the keyed Parquet table at ``path`` the rows of ``batch``
    whose key is not stored yet, and return the table.

    Stored rows are never replaced. New rows are appended as new files that
    Spark commits only when the whole write succeeds, so a load that stops
    half way leaves the table as it was and can simply be rerun; a rerun
    finds the committed keys and inserts nothing twice.
    """
    if path_exists(spark, path):
        stored_keys = spark.read.parquet(path).select(key)
        batch = batch.join(stored_keys, key, "left_anti")
    batch.write.mode("append").parquet(path)
    return spark.read.parquet(path)


COMPLETE = "_COMPLETE"


def new_version(path: str) -> str:
    """A new folder below ``path``, later in name order than all earlier ones."""
    return f"{path}/v{time.time_ns():020d}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Mark a version as whole; until then nobody reads it."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(version, COMPLETE)
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def whole_versions(spark: SparkSession, path: str) -> list[str]:
    """All whole versions below ``path``."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path}/v*/{COMPLETE}")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [f.getPath().getParent().toString() for f in found or ()]


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest whole version below ``path``; FileNotFoundError if there is none."""
    found = whole_versions(spark, path)
    if not found:
        raise FileNotFoundError(f"nothing has been saved below {path}")
    return max(found)


def append_report(spark: SparkSession, path: str, report: DataFrame, by: str) -> DataFrame:
    """Add ``report`` to the table at ``path``, partitioned by ``by``, and return each ``by``'s latest report."""
    columns = report.columns
    report.withColumn("_reported", F.lit(time.time_ns())).write.mode("append").partitionBy(by).parquet(path)
    stored = spark.read.parquet(path)
    latest = stored.groupBy(by).agg(F.max("_reported").alias("_reported"))
    return stored.join(latest, [by, "_reported"]).select(columns)
