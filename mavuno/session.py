"""Session settings the reports are written for, and the shared work folder.

Reports rely on a UTC session (timestamps are zone-less wall-clock values),
ANSI arithmetic and adaptive query execution, which re-plans joins and
shuffle partition counts from runtime statistics.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}


def build_session(master: str = "local[*]", app: str = "mavuno", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster, pass the master and sizing in ``extra``."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime SQL settings the reports assume on an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, checkpoints and report output.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster names shared storage
    that survives the loss of any executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own temp space serves.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mavuno-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to shared storage "
            "before running jobs that write snapshots, checkpoints or streams"
        )
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/mavuno/{job}/run-{uuid.uuid4().hex[:12]}"
