"""Spark session defaults and access to the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: exact UTC timestamps, adaptive query execution for
# runtime re-planning (partition coalescing, skew splitting, broadcast conversion) and
# dynamic partition overwrite so that refreshing one tenant leaves the others intact.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


# Added on a large cluster. Shuffles start wide and adaptive execution coalesces them to
# about 256 MB each, so no stage is sized by hand; large files are read in 256 MB splits;
# skewed join partitions over 512 MB are split; streaming state (positions, dispatched order
# keys) lives in RocksDB instead of executor heap; Arrow batches keep REST tasks bounded.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def build_session(app_name: str = "vitrine", master: str | None = None,
                  extra: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the engine's defaults applied; ``cluster`` adds the
    settings for large clusters."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**SESSION_DEFAULTS, **(CLUSTER_SETTINGS if cluster else {})}
    for key, value in {**base, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's folder for intermediate data, below ``spark.checkpoint.dir``. A local
    session without that setting gets a temporary one; a cluster must name a shared folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="vitrine-checkpoint-"))
    return context.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once now and kept in the shared checkpoint folder.

    Later steps read the same rows even if executors are lost, so physical facts stored in
    them (a partition number, a generated id) stay true.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
