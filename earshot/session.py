"""Session helpers: a sensible local session, and shared scratch locations.

Scratch data (checkpoints, job workspaces) always goes under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster is shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "earshot", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Checkpoints of a load go once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A landed response holds up to 50 nested items, so the Parquet reader's
        # default batch of 4096 rows can hold ~100 MB per task; smaller batches
        # keep the scan well inside a modest executor heap.
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). On a
    cluster an unset folder is an error: there is no shared place to cut lineage,
    and a machine-local folder would be lost with its executor. A local-mode
    session (one machine, as in tests) gets a fresh temporary folder instead.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example a bucket or HDFS path) before running earshot jobs")
        root = tempfile.mkdtemp(prefix="earshot-checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
