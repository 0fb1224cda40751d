"""Spark session defaults for the library's jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Times are handled as ``timestamp_ntz`` and
# converted with explicit zones, but a UTC session zone keeps any implicit
# conversion neutral.  Adaptive execution re-plans joins and coalesces
# partitions from measured shuffle sizes, and splits skewed join partitions
# (one participant may hold a large share of all rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, executor_memory_gb: int = 16, cores_per_executor: int = 4) -> dict[str, str]:
    """Settings sized to the raw input of a run.

    * File splits of 256 MB: a 100 TB input is about 400,000 scan tasks.
    * Shuffles start at one partition per 1 GB of input (at least 200, at
      most 100,000); partial aggregation shrinks raw rows long before the
      shuffle, and adaptive execution coalesces partitions to about 128 MB
      and splits skewed ones, so each reducer's share fits in an executor
      core's memory (``executor_memory_gb / cores_per_executor``).
    """
    gib = 1 << 30
    partitions = min(100_000, max(200, input_bytes // gib))
    per_core_mb = executor_memory_gb * 1024 // max(cores_per_executor, 1)
    advisory_mb = min(128, max(16, per_core_mb // 8))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_mb}m",
    }


def build_session(app_name: str = "cohortpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library defaults (overridable).

    For large runs pass ``conf=scale_conf(input_bytes)``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for written tables, which every executor can reach.

    It stays the same from session to session, so a later run finds, resumes
    and replaces what an earlier one wrote: ``spark.checkpoint.dir`` where it
    is set, else the parent of the context's own checkpoint folder, else the
    warehouse.
    """
    directory = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    own = spark.sparkContext.getCheckpointDir()
    if not directory and own:
        directory = own.rpartition("/")[0]
    return (directory or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def saved(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that a lost executor costs nothing."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_work_dir(frame.sparkSession)}/checkpoints")
    return frame.checkpoint()
