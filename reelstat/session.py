"""Session helpers: a local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "reelstat") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their outputs and lineage cuts below it, never to a
    machine-local temporary folder. When the setting is absent (a bare local
    session) a folder is chosen under the system temporary directory and set
    as the checkpoint dir, so every later call agrees.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        import tempfile

        path = tempfile.mkdtemp(prefix="reelstat-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/reelstat/{job}-{uuid.uuid4().hex[:12]}"
