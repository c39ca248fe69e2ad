"""Session settings the jobs rely on.

All topic times are UTC, so every job runs with a UTC session time zone:
calendar days and timestamp text are then the UTC ones whatever the
cluster's default zone is.  Jobs that cut lineage or keep streaming state
write below the cluster's shared ``spark.checkpoint.dir``; a private folder is
only chosen when that setting is absent (a local test session).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_UTC_KEY = "spark.sql.session.timeZone"


def use_utc(spark: SparkSession) -> None:
    """Make the session time zone UTC (idempotent)."""
    if spark.conf.get(_UTC_KEY, None) != "UTC":
        spark.conf.set(_UTC_KEY, "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only when it is unset
    (a local session) a fresh local folder is taken and recorded on the
    session, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="streamfold-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path as that system takes it."""
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), stored


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/streamfold/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a scratch table and read back, for results used several
    times: a lost executor then costs only its own tasks."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(app: str = "streamfold", cores: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (tests, CLI)."""
    cores = cores or int(os.environ.get("STREAMFOLD_CORES", "8"))
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
