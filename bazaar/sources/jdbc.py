"""Reading a table or view from a relational database over JDBC."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, user_env: str = "DB_USER",
              password_env: str = "DB_PASSWORD", partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read ``table`` with credentials taken from environment variables.

    With ``partition_column`` and bounds, Spark issues ``partitions``
    range queries in parallel instead of one query on one task.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("user", os.environ.get(user_env, "")).option("password", os.environ.get(password_env, "")))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()
