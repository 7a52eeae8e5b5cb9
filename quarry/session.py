"""Session construction and the shared work folder.

Jobs that persist state (warehouse tables, stream checkpoints, exported reports) write below the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by all executors, so a
lost executor never takes written state with it.  A session that has no such setting (a laptop or a
unit test) gets one under a fresh scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Return a session with the settings every job here assumes (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    scratch = tempfile.mkdtemp(prefix="quarry-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir() or scratch


# Optional runtime setting: a sub-folder of the checkpoint folder that separates one family of
# runs (a benchmark, a test) from the state of regular runs.
WORK_SUBDIR_KEY = "quarry.work.subdir"


def work_root(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job over one input location.

    The folder depends only on the job name and the input path, so rerunning a job over the same
    input finds the state it wrote before and can skip work it already did.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    sub = spark.conf.get(WORK_SUBDIR_KEY, None)
    if sub:
        base = f"{base}/{sub}"
    where = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(where.encode("utf-8")).hexdigest()[:12]
    return f"{base}/quarry/{job}/{tag}"
