"""Spark session settings and the shared work folder.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, splits skewed join partitions (one tag carries about a tenth of
all rows, one system account about a tenth of all answers) and turns a
sort-merge join into a broadcast join only when the runtime size of a side is
below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join partition even when the split costs one more shuffle
    # downstream (e.g. answers of one very hot question before their
    # de-duplication, which otherwise reuses the join's partitioning).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "forumlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``master`` is only set when given, so ``spark-submit`` keeps control of
    it on a cluster. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and Spark runs in local mode, a private temporary
    folder is created and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                         "before running jobs that write intermediate tables")
    local = tempfile.mkdtemp(prefix="forumlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/forumlens/{name}-{uuid.uuid4().hex[:12]}"
