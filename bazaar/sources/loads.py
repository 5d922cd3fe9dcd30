"""Tables that grow load by load, several at once.

Every load writes its rows below a folder of its own in each table it adds to, and counts
only once it is committed, for all its tables together. So a load that stops half way
leaves nothing behind that anybody reads, and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.sources.store import complete_version, new_version, path_exists, whole_versions

LOAD = "load"


class LoadedTables:
    """The tables below one folder: ``tables/<name>/load=<load>`` and a mark for each committed load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self) -> str:
        """The name of a new load, later in order than all earlier ones."""
        return new_version(f"{self.root}/commits").rsplit("/", 1)[-1]

    def commit(self, load: str) -> None:
        complete_version(self.spark, f"{self.root}/commits/{load}")

    def loads(self) -> list[str]:
        return sorted(v.rsplit("/", 1)[-1] for v in whole_versions(self.spark, f"{self.root}/commits"))

    def write(self, df: DataFrame, name: str, load: str, month: str | None = None) -> DataFrame:
        """Store rows of a load, in a folder for each value of ``month`` if given, and return them as stored."""
        path = f"{self.root}/tables/{name}/{LOAD}={load}"
        # Rows of a month meet before they are written, in as many tasks as their number needs, or each task would write every month.
        writer = df.hint("rebalance", month).write.partitionBy(month) if month else df.write
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, load_column: bool = False) -> DataFrame:
        """All committed rows of a table."""
        path = f"{self.root}/tables/{name}"
        if not path_exists(self.spark, path):
            raise FileNotFoundError(f"nothing has been loaded into {path}")
        rows = self.spark.read.parquet(path).where(F.col(LOAD).isin(self.loads()))
        return rows if load_column else rows.drop(LOAD)
