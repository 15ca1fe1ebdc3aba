"""Session settings and the shared storage location for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the reports rely on. Time zone: all instants are computed from epoch
# microseconds, and UTC keeps any timestamp display stable. AQE re-plans joins
# and coalesces or splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Remove checkpoint files once the DataFrame that wrote them is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "funnelkit",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, leave ``master`` to ``spark-submit`` and size
    ``shuffle_partitions`` so one shuffle partition stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    The cluster names it in ``spark.checkpoint.dir``; every executor and the
    driver can reach it. A local session without the setting gets a fresh
    folder, registered as the context's checkpoint folder so that later calls
    agree. On a cluster a missing setting is an error: no other folder is
    known to be shared.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = os.environ.get("TMPDIR", "/tmp")
        root = os.path.join(base, f"funnelkit-{uuid.uuid4().hex[:12]}")
        os.makedirs(root, exist_ok=True)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def checkpoint_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    A reliable checkpoint runs one job to compute the rows and another to
    write them; the rows are held (memory, then disk) between the two so they
    are computed once, and released as soon as the written copy exists. The
    copy keeps the partitioning of ``df`` and survives the loss of executors.
    """
    storage_root(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
