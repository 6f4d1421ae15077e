"""Table access by name under a tables folder.

A table is ``{tables_dir}/{name}.parquet`` (a file or a folder of part
files) or ``{tables_dir}/{name}`` (a folder, possibly partitioned by
``collected_date``). The folder may be a warehouse that loads, streams and
rebuilds write to: a raw table then has the rows of all of them. Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.sources import storage, warehouse

# Largest dimension that may be broadcast to every task. A park directory has
# tens of rows; the bound protects against a mis-sized input being shipped.
MAX_BROADCAST_ROWS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    """Resolve the storage path of table ``name`` under ``tables_dir``."""
    base = tables_dir.rstrip("/")
    spark = SparkSession.active()
    if storage.exists(spark, f"{base}/{name}.parquet") or not storage.exists(spark, f"{base}/{name}"):
        return f"{base}/{name}.parquet"
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name``; raw tables get their fixed schema's column order."""
    schema = schemas.RAW_SCHEMAS.get(name)
    if schema is not None and name in warehouse.contents(spark, tables_dir).tables:
        return warehouse.read_raw(spark, tables_dir, name)
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def spread_scan(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread a narrow batch scan over every core of the session.

    A Parquet scan yields one task per file split, so a table kept in a few
    small files is processed by a few tasks while the other cores wait. When
    the scan has fewer tasks than the session has cores, the rows are
    repartitioned (on ``key`` when given, else evenly) into one partition
    per core. A large input of many files already yields enough tasks and is
    returned untouched, so this never adds a shuffle at scale. Worth it only
    before CPU-heavy per-row work (parsing documents); before a plain
    aggregate the extra shuffle costs more than it saves.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= cores or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key) if key else df.repartition(cores)


def read_parks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "parks").select("park_id", "park_name", "time_zone")


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Past the bound the frame
    is returned unhinted, so the join falls back to a shuffle join (which
    AQE can still turn into a broadcast at run time if it proves small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_park_name(df: DataFrame, parks: DataFrame, keep_time_zone: bool = False) -> DataFrame:
    """Left-join the park directory on an exact, case-sensitive ``park_id``.

    Unknown ids keep their rows and get a NULL ``park_name``; the directory's
    ids are unique, so no row is multiplied.
    """
    cols = ["park_id", "park_name"] + (["time_zone"] if keep_time_zone else [])
    dim = bounded_broadcast(parks.select(*cols))
    return df.join(dim, on="park_id", how="left")


def with_local_time(df: DataFrame, parks: DataFrame, ts: str = "collected_at") -> DataFrame:
    """Attach park name and the park's wall-clock time; unknown parks dropped.

    ``local_ts`` is ``ts`` on the wall clock of the park's IANA zone
    (daylight saving honoured) as a timestamp rendered in the UTC session,
    with ``local_date``, ``local_hour`` and ``day_of_week`` derived from it.
    """
    dim = bounded_broadcast(parks.select("park_id", "park_name", "time_zone"))
    local = F.from_utc_timestamp(F.col(ts), F.col("time_zone"))
    return (df.join(dim, on="park_id", how="inner")
              .withColumn("local_ts", local)
              .withColumn("local_date", F.to_date("local_ts"))
              .withColumn("local_hour", F.hour("local_ts"))
              .withColumn("day_of_week", F.date_format("local_ts", "EEE")))
