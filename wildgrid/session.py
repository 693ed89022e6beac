"""Spark session setup, and the shared checkpoint directory for data that must survive executor loss."""

import re
import tempfile

from pyspark.sql import SparkSession

from wildgrid.functions import adapter

# Spark sizes tasks by bytes, but geometries take far longer to process per megabyte than plain columns. These settings
# make adaptive query execution keep all cores busy on small shuffles and split skewed join partitions early.
GEOMETRY_TUNING = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# The advisory partition size also determines output file size, so clusters keep Spark's larger default.
SINGLE_MACHINE_TUNING = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

# The planner estimates a join side's size from its files, ignoring how much decompression and tiling expand it. With
# these settings, broadcast joins are chosen only from runtime statistics.
ADAPTIVE_BROADCAST_TUNING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for wildgrid. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("wildgrid")
    if master is not None:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return prepare(builder.config(map=defaults | (settings or {})).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Install the adapter and apply the default tuning to a session, without overriding existing settings."""
    adapter.install(spark)
    defaults = GEOMETRY_TUNING | (SINGLE_MACHINE_TUNING if is_local(spark) else {})
    if all(spark.conf.get(key, None) is None for key in ADAPTIVE_BROADCAST_TUNING):
        defaults = defaults | ADAPTIVE_BROADCAST_TUNING
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def copy_session_settings(target: SparkSession, source: SparkSession) -> SparkSession:
    """Copy the modifiable SQL settings of ``source``, including runtime changes, to ``target`` and prepare it."""
    for key, value in source.conf.getAll.items():
        if key.startswith("spark.sql.") and target.conf.isModifiable(key):
            target.conf.set(key, value)
    return prepare(target)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without, and gets a temporary one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wildgrid-"))
    return context.getCheckpointDir()
