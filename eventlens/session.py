"""Session helpers: a tuned local session for tests and the work folder of a job.

Jobs that write (model versions, streaming sinks, checkpoints) use the shared
folder the cluster names in ``spark.checkpoint.dir``. Only local runs and
tests set that folder themselves, and only when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TUNING = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("eventlens")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    for k, v in TUNING.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set the folder of a running session; ``spark.checkpoint.dir`` itself can only be set before one starts."""
    spark.sparkContext.setCheckpointDir(path)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh temporary folder.

    On a cluster the folder must be configured (``spark.checkpoint.dir``):
    machine-local folders are not visible to every executor.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="eventlens-")
    use_checkpoint_dir(spark, root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/eventlens/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
