"""Session helpers: UTC time zone, a shared work folder, and a local builder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every timestamp in this library is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def session_like(spark: SparkSession, changed: dict[str, str | int]) -> SparkSession:
    """A session with the settings of ``spark`` except those ``changed``."""
    session = spark.newSession()
    settings = {k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)}
    for key, value in (settings | changed).items():
        session.conf.set(key, value)
    return session


def local_session(app: str = "marketmood", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("MARKETMOOD_DRIVER_MEMORY", "8g"))
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; the
    jobs write stream checkpoints, sink folders and lineage cuts below it.  In
    local mode, where nothing is shared anyway, an unset value is filled with a
    fresh folder for this session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running marketmood jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmood-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, for a small result that is used several times."""
    shared_root(df.sparkSession)
    return df.checkpoint()
