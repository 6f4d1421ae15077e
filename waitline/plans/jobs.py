"""Jobs that write: mart refresh, CSV export, quarantine split, current-status upserts and the incremental weather-mart refresh."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waitline.operators import marts, quality, reports, rides, staging
from waitline.plans.inputs import Inputs, end_of_latest_day
from waitline.schemas import WAIT_COLUMNS
from waitline.session import cut_lineage, use_utc, work_dir
from waitline.sources import storage
from waitline.sources.tables import bounded_broadcast

MART_NAMES = ["mart_wait_times_by_park", "mart_wait_times_by_ride", "mart_weather_vs_wait_times"]


# ---- mart refresh --------------------------------------------------------------------------

def build_marts(raw_wait_times: DataFrame, raw_weather: DataFrame, parks: DataFrame, as_of,
                lookback_hours: int | None = marts.LOOKBACK_HOURS) -> dict[str, DataFrame]:
    stg = staging.stg_wait_times(raw_wait_times, parks)
    return {
        "mart_wait_times_by_park": marts.mart_wait_times_by_park(stg, as_of, lookback_hours),
        "mart_wait_times_by_ride": marts.mart_wait_times_by_ride(stg, as_of, lookback_hours),
        "mart_weather_vs_wait_times": marts.mart_weather_vs_wait_times(stg, staging.stg_weather(raw_weather)),
    }


def publish_marts(built: dict[str, DataFrame], marts_dir: str) -> DataFrame:
    """Write each mart as a new version and switch readers to it.

    A mart's pointer moves only after its files are complete; a failure
    leaves the previous version current. Returns (mart, row_count).
    """
    spark = next(iter(built.values())).sparkSession
    counts = []
    for name, df in built.items():
        obs = Observation(f"{name}-{uuid.uuid4().hex[:6]}")
        storage.publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{marts_dir}/{name}")
        counts.append((name, storage.observed_rows(obs)))
    return spark.createDataFrame(counts, "mart string, row_count bigint")


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame | None:
    return storage.read_current(spark, f"{marts_dir}/{name}")


def refresh_marts(spark: SparkSession, tables_dir: str, marts_dir: str | None = None, as_of=None,
                  lookback_hours: int | None = marts.LOOKBACK_HOURS) -> DataFrame:
    """Rebuild the three marts from the raw history in one run.

    ``as_of`` is fixed once for the run (default: midnight after the newest
    loaded day) so both lookback marts share one cut-off.
    """
    i = Inputs(spark, tables_dir)
    as_of = as_of if as_of is not None else end_of_latest_day(i.raw_wait_times)
    marts_dir = marts_dir or work_dir(spark, "marts")
    return publish_marts(build_marts(i.raw_wait_times, i.raw_weather, i.parks, as_of, lookback_hours), marts_dir)


# ---- CSV export ----------------------------------------------------------------------------

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, order: list[Column]) -> None:
    """CSV with upper-case header, doubled embedded quotes and +00:00 stamps.

    A mart is small, so it becomes one file, sorted by ``order`` inside its
    only partition. Text is written as it is, spaces at its ends included.
    """
    out = df.repartition(1).sortWithinPartitions(*order)
    out = out.toDF(*[c.upper() for c in df.columns])
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv_lines(spark: SparkSession, path: str, label: str) -> DataFrame:
    """The data lines of a written CSV folder with 1-based line numbers."""
    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    lines = files.select("_file", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
    return (lines.where(F.col("pos") > 0)
            .select(F.lit(label).alias("file"), F.col("pos").cast("long").alias("line_no"), "line"))


def export_marts_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Export the park and ride marts (not the weather mart) as CSV for a BI
    tool and return the written lines."""
    i = Inputs(spark, tables_dir)
    as_of = as_of if as_of is not None else end_of_latest_day(i.raw_wait_times)
    out_dir = out_dir or work_dir(spark, "export")
    stg = i.stg_wait_times()
    park = marts.mart_wait_times_by_park(stg, as_of)
    ride = marts.mart_wait_times_by_ride(stg, as_of)
    write_csv(park, f"{out_dir}/mart_wait_times_by_park", reports.park_mart_order(park))
    write_csv(ride, f"{out_dir}/mart_wait_times_by_ride", reports.ride_mart_order())
    return (read_csv_lines(spark, f"{out_dir}/mart_wait_times_by_park", "park")
            .unionByName(read_csv_lines(spark, f"{out_dir}/mart_wait_times_by_ride", "ride")))


# ---- quarantine split ----------------------------------------------------------------------

def split_quarantine(raw: DataFrame, parks: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with the first broken rule) apart."""
    tagged = quality.with_quarantine_reason(raw, parks)
    storage.write_partitioned(tagged.where(F.col("reason").isNull()).drop("reason"), clean_path, "collected_date")
    storage.write_partitioned(tagged.where(F.col("reason").isNotNull()), quarantine_path, "collected_date")


def quarantine_invalid_waits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    i = Inputs(spark, tables_dir)
    out_dir = out_dir or work_dir(spark, "quarantine")
    split_quarantine(i.raw_wait_times, i.parks, f"{out_dir}/clean", f"{out_dir}/quarantined")
    clean = spark.read.parquet(f"{out_dir}/clean").withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(f"{out_dir}/quarantined")
    cols = WAIT_COLUMNS + ["reason"]
    return clean.select(*cols).unionByName(bad.select(*cols))


# ---- current ride status board -------------------------------------------------------------

#: One number per ride, so more of them may be broadcast than rows of a dimension.
MAX_MOMENTS = 1_000_000
BOARD_COLUMNS = ["ride_id", "ride_name", "park_id", "status", "standby_wait", "lightning_lane_state", "collected_at"]


def latest_per_ride(rows: DataFrame) -> DataFrame:
    """Each ride's newest row (ties: status, then wait, descending, NULLs last).

    One max over a struct: newest time first, then the tie-breakers, then
    the remaining columns so the choice is deterministic. Such a max sorts its
    rows, so it gets only those of each ride's newest moment. They are found by a
    hash of ride and time; a row that shares one by chance just loses to the newest.
    """
    rows = rows.where(F.col("ride_id").isNotNull())
    moment = F.xxhash64("ride_id", "collected_at").alias("_moment")
    newest = rows.groupBy("ride_id").agg(F.max("collected_at").alias("collected_at")).select(moment)
    rows = rows.withColumn("_moment", moment).join(bounded_broadcast(newest, MAX_MOMENTS), "_moment", "left_semi")
    key = F.struct("collected_at", "status", "standby_wait", "ride_name", "park_id", "lightning_lane_state")
    best = rows.groupBy("ride_id").agg(F.max(key).alias("b"))
    return best.select("ride_id", "b.ride_name", "b.park_id", "b.status", "b.standby_wait",
                       "b.lightning_lane_state", "b.collected_at")


def merge_current_status(spark: SparkSession, board_base: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of polls into the stored board; an older row never wins.

    The merge is the same max as ``latest_per_ride`` over the old board and
    the batch, so batches may arrive in any order. The result is published
    as a new version.
    """
    old = storage.read_current(spark, board_base)
    incoming = batch.select(*BOARD_COLUMNS)
    merged = latest_per_ride(incoming if old is None else old.select(*BOARD_COLUMNS).unionByName(incoming))
    storage.publish(merged, board_base)
    return storage.read_current(spark, board_base)


def upsert_current_ride_status(spark: SparkSession, tables_dir: str, board_base: str | None = None) -> DataFrame:
    board_base = board_base or work_dir(spark, "ride-status")
    return merge_current_status(spark, board_base, Inputs(spark, tables_dir).raw_wait_times)


# ---- incremental weather mart ---------------------------------------------------------------

MART_SCHEMA = ("wait_hour timestamp, park_name string, avg_wait_minutes double, max_wait_minutes int, "
               "rides_tracked bigint, temperature_f double, humidity_pct int, precipitation_mm double, "
               "weather_condition string, temp_category string, wind_speed_kmh double")


def read_weather_mart(spark: SparkSession, mart_base: str) -> DataFrame:
    """The incrementally refreshed weather mart: the current files of every date."""
    dates = storage.read_current(spark, f"{mart_base}/dates")
    folders = [] if dates is None else [r.folder for r in dates.select("folder").collect()]
    if not folders:
        return spark.createDataFrame([], MART_SCHEMA)
    return spark.read.schema(MART_SCHEMA).parquet(*folders)


def refresh_weather_mart_incremental(spark: SparkSession, raw_wait_path: str, raw_weather_path: str,
                                     parks: DataFrame, mart_base: str) -> DataFrame:
    """Recompute the weather mart only for UTC dates touched by new raw files.

    Two small tables beside the mart hold its state, so it outlives the
    session and its catalog: ``dates`` names the folder of each date's current
    rows, ``files`` the raw files seen so far. Late rows in new files are caught
    whatever their times. A touched date is recomputed from its full raw
    history into a new folder; readers switch to all new folders at once. The
    files count as seen only after that, so a run that breaks off is repeated.
    """
    use_utc(spark)
    waits, readings = spark.read.parquet(raw_wait_path), spark.read.parquet(raw_weather_path)
    file = F.col("_metadata.file_path").alias("file")
    files = cut_lineage(waits.select(file, "collected_date").unionByName(readings.select(file, "collected_date")).distinct(), "raw-files")
    seen = storage.read_current(spark, f"{mart_base}/files")
    new = files if seen is None else files.join(seen, "file", "left_anti")
    touched = [r[0] for r in new.select("collected_date").distinct().collect()]
    if touched:
        of_dates = F.col("collected_date").isin(touched)
        mart = marts.mart_weather_vs_wait_times(staging.stg_wait_times(waits.where(of_dates), parks),
                                                staging.stg_weather(readings.where(of_dates)))
        target = f"{mart_base}/parts/{storage.new_version()}"
        (mart.withColumn("wait_date", F.to_date("wait_hour")).hint("rebalance", "wait_date")
         .write.mode("errorifexists").partitionBy("wait_date").parquet(target))
        held = [(d, f"{target}/wait_date={d.isoformat()}") for d in touched
                if storage.exists(spark, f"{target}/wait_date={d.isoformat()}")]
        dates = spark.createDataFrame(held, "wait_date date, folder string")
        old = storage.read_current(spark, f"{mart_base}/dates")
        if old is not None:
            dates = old.where(~F.col("wait_date").isin(touched)).unionByName(dates)
        storage.publish(dates, f"{mart_base}/dates")
        storage.publish(files.select("file").distinct(), f"{mart_base}/files")
    return read_weather_mart(spark, mart_base).select(*marts.WEATHER_MART_COLUMNS)


# ---- ride name history -----------------------------------------------------------------------

def merge_ride_name_history(spark: SparkSession, history_base: str, raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new polls, already part of ``raw``, into the stored name history and publish it as a new version."""
    old = storage.read_current(spark, history_base)
    merged = rides.ride_name_history(raw) if old is None else rides.merge_name_history(old, raw, new_rows)
    storage.publish(merged, history_base)
    return storage.read_current(spark, history_base)


def update_ride_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name history of all days but the newest, stored, with the newest day merged into it."""
    raw = Inputs(spark, tables_dir).raw_wait_times
    history, end = work_dir(spark, "name-history"), end_of_latest_day(raw)
    if end is None:
        return merge_ride_name_history(spark, history, raw, raw)
    new = F.coalesce(F.col("collected_at") >= F.lit(end - dt.timedelta(days=1)), F.lit(False))
    merge_ride_name_history(spark, history, raw.where(~new), raw.where(~new))
    return merge_ride_name_history(spark, history, raw, raw.where(new))
