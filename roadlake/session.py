"""Session helpers: a tuned local session, the shared work folder and time zones."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every roadlake job relies on: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "roadlake") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the operator.
    Only a local-mode session without the setting gets a fresh folder under
    the system temp dir, so tests and laptops work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running roadlake jobs")
    root = tempfile.mkdtemp(prefix="roadlake-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: the SparkContext's dir follows the setting."""
    root = checkpoint_root(spark)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root


def folder_entries(spark: SparkSession, path: str) -> int | None:
    """How many entries a folder has on whatever file system it is; None if it is no folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return len(files.listStatus(place)) if files.exists(place) and files.getFileStatus(place).isDirectory() else None


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(place)
    return path


@contextmanager
def partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within this block, a table insert that overwrites replaces only the partitions it has rows for.

    The writer's own option does not reach a table insert, only the session's setting does.
    New partitions replace the old ones when all tasks have ended, so a failed insert changes nothing.
    """
    with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        yield


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Within this block, shuffles are divided among at least ``least`` tasks."""
    name = "spark.sql.shuffle.partitions"
    with _setting(spark, name, str(max(least, int(spark.conf.get(name))))):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def session_time_zone(spark: SparkSession | None = None) -> str:
    spark = spark or SparkSession.active()
    return spark.conf.get("spark.sql.session.timeZone")
