"""Small files and atomically published versions of tables.

Parquet folders have no transactions, so a table that must be replaced
while readers use it is stored as immutable versions under
``{base}/_versions/{version}`` plus one-line pointer files in ``{base}/_pointers``.
A new version is fully written before its pointer file appears (written under
a temporary name, then renamed); the newest pointer names the current
version. Readers see the old or the new table, never a partial one, and a failed
run leaves the old version current. No version is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

POINTERS = "_pointers"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
#: Dates that one task writes side by side.
OPEN_FILES = 100


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it doesn't exist."""
    fs, p, _ = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """The sizes of the data files in a folder."""
    fs, p, _ = _fs(spark, path)
    return [st.getLen() for st in fs.listStatus(p) if st.isFile() and not st.getPath().getName().startswith(("_", "."))]


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` to the new folder ``path``, a subfolder for each value of ``partition_by``.

    A task keeps the files of several values open instead of sorting its rows by
    value first; whole rows take many times the room of a compressed file. Only a
    task with more than ``OPEN_FILES`` values sorts the rest.
    """
    spark = df.sparkSession
    before = spark.conf.get(OPEN_FILES_CONF, "0")
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small text file ``path`` so that it appears complete or not
    at all (written under a temporary name, then renamed). False if there is
    such a file already; then nothing changes."""
    fs, p, jvm = _fs(spark, path)
    if fs.exists(p):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        if not fs.exists(p):
            raise IOError(f"could not publish {path}")
        fs.delete(tmp, False)
        return False
    return True


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in this run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


def current_version(spark: SparkSession, base: str) -> str | None:
    """The version named by the newest pointer file of ``base`` (None if none)."""
    newest = max((n for n in names(spark, f"{base}/{POINTERS}") if n.endswith(".ptr")), default=None)
    return read_text(spark, f"{base}/{POINTERS}/{newest}") if newest else None


def new_version() -> str:
    """A name for a version; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(base: str, version: str) -> str:
    return f"{base}/_versions/{version}"


def publish(df: DataFrame, base: str, version: str | None = None, partition_by: str | None = None) -> str:
    """Write ``df`` as a new version of table ``base`` and make it current.

    The version folder is new, and it becomes current when a new pointer
    file appears; earlier versions and pointers stay untouched.
    """
    spark = df.sparkSession
    version = version or new_version()
    target = version_path(base, version)
    if partition_by:
        write_partitioned(df.hint("rebalance", partition_by), target, partition_by)
    else:
        df.write.mode("errorifexists").parquet(target)
    write_new_text(spark, f"{base}/{POINTERS}/{new_version()}.ptr", version)
    return target


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The current version of a published table, or None before the first publish."""
    version = current_version(spark, base)
    if version is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(base, version))


def observed_rows(obs: Observation, name: str = "rows") -> int:
    """The count observed as ``name`` during a write (0 when nothing ran).

    When the planner proves a write's input empty no task runs, so the
    observed row is never filled in and Spark fails an assertion on reading
    it; that case wrote no rows.
    """
    try:
        metrics = obs.get
    except Py4JJavaError as err:
        if "assertion failed" not in str(err):
            raise
        return 0
    return int(metrics.get(name, 0) or 0)
