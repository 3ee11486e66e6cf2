"""Session settings and the shared work folder.

Times in the fleet's feeds are zoneless wall-clock times that the jobs read as
UTC, so every job pins the session time zone.  Jobs that must cut lineage,
keep streaming checkpoints or land tables write below the shared folder that
the cluster names in ``spark.checkpoint.dir``; only a session without that
setting (a laptop or a test) gets a private temporary folder instead.

Checkpoint folders are cleared now and then.  Models, landed tables and sinks that
must last can have a shared folder of their own: ``spark.fleetlens.dir``.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

TIME_ZONE = "UTC"
LASTING_DIR = "spark.fleetlens.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC and make sure checkpoints have a home."""
    spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    ensure_checkpoint_dir(spark)
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None in a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    context = _context(spark)
    value = context.getConf().get("spark.checkpoint.dir", None) if context is not None else None
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only if none is set."""
    context = _context(spark)
    if context is None:
        configured = _configured_checkpoint_dir(spark)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder in shared storage")
        return configured
    current = context.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint_dir(spark)
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder in shared storage: jobs keep checkpoints, "
                "stream state and landed tables there, and a machine-local folder is not visible to executors"
            )
        configured = tempfile.mkdtemp(prefix="fleetlens-checkpoints-")
    context.setCheckpointDir(configured)
    return context.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, sinks, stream checkpoints and saved models."""
    configured = spark.conf.get(LASTING_DIR, None) or _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/fleetlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def recommended_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 * 1024**2) -> dict:
    """Session settings for a cluster run over about ``input_bytes`` of input.

    Shuffle partitions are sized so a partition holds roughly ``partition_bytes``
    of input (AQE coalesces them when aggregation shrinks the data, and splits
    skewed join partitions); streaming state goes to RocksDB so large window
    state spills to local disk instead of the executor heap.  The shuffle
    partition count of a stateful stream is fixed at its first start.
    """
    partitions = max(2 * total_cores, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
