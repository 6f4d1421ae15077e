"""Session helpers: time zone, shared work folders and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waitline.sources import storage

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hour buckets, UTC dates and timestamp rendering all depend on the
    session zone, so every job runs in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster session must name it: a folder on one machine is not visible
    to the executors. Only a local-mode session without the setting (as in
    tests) gets a private folder, created once and registered both as the
    setting and as the context's checkpoint directory.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="waitline-")
        try:
            spark.conf.set(CHECKPOINT_CONF, value)
        except Exception:
            pass
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
    except Exception:
        pass
    return value.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/waitline/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "cut", path: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a fresh folder under the
    shared folder and return a read of it.

    Used where a plan would otherwise be recomputed from the raw scan by
    several consumers, or where lineage would grow across iterations. The
    written table survives lost executors (unlike a cache), and Parquet keeps
    it columnar and compressed. The shuffle files behind the table are freed as
    soon as it is written, so a job of many steps holds those of one at a time.
    """
    spark = df.sparkSession
    path = path or work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(f"{path}/table")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(f"{path}/table")


@contextmanager
def written_once(df: DataFrame, name: str = "cut") -> Iterator[DataFrame]:
    """``cut_lineage`` for the time of a ``with`` block: its own folder is removed at the end."""
    path = work_dir(df.sparkSession, name)
    try:
        yield cut_lineage(df, name, path)
    finally:
        storage.remove_own(df.sparkSession, path)
