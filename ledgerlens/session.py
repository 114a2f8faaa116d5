"""Spark session settings and shared storage locations.

The jobs expect a session with ANSI SQL semantics (Spark 4 default), UTC as
the session time zone (load times are UTC instants and their dates are UTC
dates), and adaptive query execution so shuffle partition counts and skewed
joins are re-planned from runtime sizes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Partition counts are left to the cluster
# configuration; AQE coalesces small shuffles and splits skewed ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Where jobs that publish tables write them, if the session names a place.
TABLES_DIR_CONF = "spark.ledgerlens.tables.dir"


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    # Building plans from Python is a round trip per call; skip the call-site
    # capture that only enriches error messages.
    conf["spark.python.sql.dataFrameDebugging.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in REQUIRED_CONF.items():
        spark.conf.set(k, v)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints live there so that they survive the
    loss of an executor. Only a local-mode session without the setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Folder for tables the jobs publish: ``spark.ledgerlens.tables.dir``, else the warehouse.

    Without either setting Spark's warehouse is a folder of the driver's
    machine, which a cluster's executors don't share.
    """
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        if not _is_local(spark) and not spark.sparkContext.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError(f"set {TABLES_DIR_CONF} or spark.sql.warehouse.dir to a folder shared by the cluster")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
