"""Session settings and the shared folders jobs write into.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state (streams,
incremental loads) write into the folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the session; only when it
is unset (a laptop or a test) is a folder under the session's warehouse
directory used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerframe", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the warehouse jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits the partition of a hot account in skewed joins.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoints written by the numbering operators are removed once no DataFrame uses them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, making sure the SparkContext uses it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    fallback = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(fallback)
    return fallback


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, for results that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerframe/{purpose}-{uuid.uuid4().hex[:12]}"
