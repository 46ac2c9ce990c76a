"""Session helpers: building a session, the shared checkpoint folder and the
job workspace where written tables, models and stream checkpoints live."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.tillguard.workspace"


def build_session(master: str = "local[*]", app_name: str = "tillguard",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  **extra: str) -> SparkSession:
    """A session configured the way the jobs expect: UTC session time zone
    (timestamps are instants), AQE with skew handling, Arrow transfer."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; windows and hour buckets assume it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A local session without one gets a fresh scratch folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="tillguard-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so values tagged by position survive task retries unchanged."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream checkpoints jobs write.

    Taken from ``spark.tillguard.workspace`` when set, else a folder under
    the shared checkpoint folder."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # getCheckpointDir adds a per-application sub folder; keep jobs beside it
    path = f"{root}/tillguard-workspace"
    spark.conf.set(WORKSPACE_CONF, path)
    return path


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job inside the workspace."""
    return f"{workspace(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def run_together(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs at the same time and return their results in order. The
    cores that one job's short stages leave idle work for the others."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in started]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream a table from: a table stored as
    a folder streams that folder; a table stored as one file streams its
    parent folder filtered to that file name (file stream sources take
    folders only)."""
    target = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(target)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.getFileStatus(place).isFile():
        parent, name = target.rsplit("/", 1)
        return parent, name
    return path, None
