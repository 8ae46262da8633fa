"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: ANSI semantics, UTC wall clock
# for timestamp_ntz formatting, adaptive execution for shuffle coalescing and
# skew splitting.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Wide validation expressions make constraint inference quadratic; it only
    # derives extra filters, so it is switched off.
    "spark.sql.constraintPropagation.enabled": "false",
    # Java interprets methods above this size; Spark then takes smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "roomledger",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    The master and the number of shuffle partitions are left to the cluster unless given.
    ``checkpoint_dir`` is only applied when the cluster has not named a shared
    checkpoint folder already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone"):
        spark.conf.set(key, conf[key])
    if checkpoint_dir and not shared_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def read_few_rows_at_once(spark: SparkSession) -> None:
    """Let the session read Parquet in batches of 128 rows, for tables whose rows are whole files.

    By default a batch has 4,096 rows, must fit in 2 GB and is held in memory at once.
    """
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "128")


def shared_root(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it so that
    every executor (and a restarted driver) sees them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
    return root.rstrip("/") if root else None


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for a job's written tables or documents.

    Below the shared folder when the session names one, else below the SQL
    warehouse folder (the cluster's location for managed tables).
    """
    root = shared_root(spark, required=False)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/roomledger-{purpose}-{uuid.uuid4().hex[:12]}"
