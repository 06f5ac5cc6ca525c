"""Session settings and the shared working folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size: adaptive execution re-plans
# joins and shuffle partition counts from runtime sizes and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WAREHOUSE_CONF = "spark.shopfloor.warehouse.dir"


def create_session(master: str | None = None, app_name: str = "shopfloor",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Target bytes per shuffle partition once adaptive execution has coalesced them.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle settings for a run over ``input_bytes`` of input on ``cores`` executor cores.

    Starts with enough shuffle partitions for ~256 MB each (at least two waves
    of tasks) and lets adaptive execution coalesce small ones and split skewed
    ones; scans are split into 256 MB pieces.
    """
    partitions = max(2 * cores, input_bytes // PARTITION_BYTES)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * PARTITION_BYTES),
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="shopfloor-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the shared working folder."""
    return f"{work_dir(spark)}/shopfloor/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_dir(spark: SparkSession, name: str) -> str:
    """Where a job writes its output tables: the configured warehouse, else a new scratch folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return f"{configured.rstrip('/')}/{name}"
    return scratch_path(spark, name)
