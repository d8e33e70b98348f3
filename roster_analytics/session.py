"""Session settings and the shared storage folder.

Jobs that cut lineage or store tables write below the folder the cluster names
in ``spark.checkpoint.dir``.  A session without that setting (a laptop or a
test) gets one below the SQL warehouse folder, which is shared storage on a
cluster as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production job wants on every cluster: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion by measured size) and a
# fixed session time zone so dates and timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "roster_analytics",
                  shuffle_partitions: int | None = None, max_partition_bytes: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``shuffle_partitions`` is the starting shuffle width (adaptive execution
    coalesces it towards 128 MB partitions); ``max_partition_bytes`` caps the
    size of one input split, e.g. ``"256m"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if max_partition_bytes:
        conf["spark.sql.files.maxPartitionBytes"] = max_partition_bytes
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stored tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset,
    a folder below ``spark.sql.warehouse.dir`` is used and registered as the
    checkpoint folder, so ``DataFrame.checkpoint`` works in every session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith(("file:", "/")) and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse + "/_roster_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    storage_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below :func:`storage_root`."""
    return f"{storage_root(spark)}/roster_analytics/{job}/run-{uuid.uuid4().hex}"
