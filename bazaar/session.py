"""Session helpers: building a session, and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.bazaar.output.dir"


def build_session(master: str | None = None, app_name: str = "bazaar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE is on so that joins switch to broadcast only after runtime statistics
    prove a side small, skewed shuffle partitions are split, and small
    partitions are coalesced. The session time zone is UTC so that text
    timestamps keep their wall-clock value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables.

    Taken from ``spark.bazaar.output.dir`` when set, else a ``bazaar``
    folder inside Spark's warehouse directory, which a cluster points at
    shared storage.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, "") or f"{_warehouse_dir(spark)}/bazaar"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(output_path(spark, "_checkpoints"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def _input_tag(data_dir: str) -> str:
    clean = data_dir.rstrip("/")
    return f"{clean.rsplit('/', 1)[-1]}-{hashlib.sha1(clean.encode()).hexdigest()[:8]}"


def durable_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder of tables and models that later applications find again.

    It depends only on the output root and the input folder. What is stored there
    is added to, never replaced: see the keyed tables and versions in
    :mod:`bazaar.sources.store`.
    """
    return output_path(spark, "durable", _input_tag(data_dir), *parts)


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for results derived from one input folder in this run.

    Results of different inputs never mix: the folder name carries the
    input folder's last name and a short hash of its full path. Results of
    different runs never mix either: everything sits under the Spark
    application id, so a job only ever replaces folders its own run made.
    """
    return output_path(spark, spark.sparkContext.applicationId, _input_tag(data_dir), *parts)
