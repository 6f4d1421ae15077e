"""Continuously maintained boards over raw wait rows read as a stream.

Over a warehouse, both boards follow its commits, so they see the rows of every
load, stream and rebuild. Over plain files, the ride-status board max-merges each micro-batch into a stored, versioned
table keyed by ride (bounded by the number of rides). The park-hour board
keeps running totals in the state store and logs changed hours per batch.
Both are idempotent under batch replay, so with the checkpoint a stopped
query resumes without double counting. No watermark is used: late rows are
always counted unless a lateness bound is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket, mean_half_up, wait_mean
from waitline.operators.marts import filter_operating, filter_reported_waits
from waitline.plans.jobs import BOARD_COLUMNS, latest_per_ride
from waitline.schemas import RAW_WAIT_TIMES
from waitline.session import use_utc
from waitline.sources import landing, storage
from waitline.sources.tables import bounded_broadcast, with_park_name
from waitline.sources.warehouse import (ANY_DATE, COMMITS, NO_DATE, commit, contents, parts_of, parts_without, read_parts,
                                        write_load)
from waitline.streaming.ingest import run_to_end


RAW, BOARD, SEEN = "raw_wait_times", "board", "commit"
STATUS_SCHEMA = ("ride_id string, ride_name string, park_id string, status string, standby_wait int, "
                 "lightning_lane_state string, collected_at timestamp, collected_date date")
HOURLY_SCHEMA = ("wait_hour timestamp, park_name string, avg_wait_minutes double, max_wait_minutes int, "
                 "rides_tracked bigint, polls bigint, collected_date date")


def follow_commits(spark: SparkSession, warehouse: str, checkpoint: str, update) -> None:
    """Stream the commits of a warehouse, calling ``update`` for each batch of new ones."""
    commits = spark.readStream.format("text").option("wholetext", "true").load(f"{warehouse.rstrip('/')}/{COMMITS}")
    run_to_end(commits, checkpoint, lambda batch, batch_id: update())


def follow_ride_status(spark: SparkSession, warehouse: str, board_dir: str) -> DataFrame:
    """Each ride's latest status over the whole raw table of a warehouse, kept up to date.

    New loads are merged into the board. If a job has replaced or moved rows, the
    board is made anew from those there are. The board and the number of the
    commit it shows change together, so no load counts twice.
    """
    use_utc(spark)

    def update() -> None:
        board, now = contents(spark, board_dir), contents(spark, warehouse)
        shown = contents(spark, warehouse, board.marks.get(SEEN, 0)).tables.get(RAW, {})
        held = now.tables.get(RAW, {})
        if board.marks.get(SEEN) == now.number:
            return
        replaced = bool(parts_without(shown, held))
        rows = read_parts(spark, warehouse, RAW, held if replaced else parts_without(held, shown), RAW_WAIT_TIMES).select(*BOARD_COLUMNS)
        if not replaced:
            rows = rows.unionByName(read_status(spark, board_dir))
        latest = latest_per_ride(rows).withColumn("collected_date", F.to_date("collected_at"))
        commit(spark, board_dir, {BOARD: write_load(latest, board_dir, BOARD)}, marks={SEEN: now.number}, replaces=board)
    follow_commits(spark, warehouse, f"{board_dir}/_checkpoint", update)
    return read_status(spark, board_dir)


def read_status(spark: SparkSession, board_dir: str) -> DataFrame:
    return read_parts(spark, board_dir, BOARD, contents(spark, board_dir).tables.get(BOARD, {}), STATUS_SCHEMA).select(*BOARD_COLUMNS)


def follow_park_hours(spark: SparkSession, warehouse: str, parks: DataFrame, board_dir: str) -> DataFrame:
    """Hourly operating waits per park over the whole raw table of a warehouse, kept up to date.

    Commits tell which dates have changed. Only those are computed again, from all
    their rows, so late, replaced and removed rows count right and no state grows
    with the history.
    """
    use_utc(spark)

    def update() -> None:
        board, now = contents(spark, board_dir), contents(spark, warehouse)
        shown = contents(spark, warehouse, board.marks.get(SEEN, 0)).tables.get(RAW, {})
        held, old = now.tables.get(RAW, {}), board.tables.get(BOARD, {})
        changed = {d for a, b in ((shown, held), (held, shown)) for dates in parts_without(a, b).values() for d in dates}
        if not changed:
            return
        everything = ANY_DATE in changed
        rows = read_parts(spark, warehouse, RAW, held if everything else parts_of(held, changed.__contains__), RAW_WAIT_TIMES)
        if not everything:
            rows = rows.where(F.coalesce(F.col("collected_date").cast("string"), F.lit(NO_DATE)).isin(sorted(changed)))
        waits = with_park_name(filter_operating(filter_reported_waits(rows)), parks)
        stats = (waits.groupBy(hour_bucket("collected_at").alias("wait_hour"), "park_name")
                 .agg(wait_mean().alias("avg_wait_minutes"), F.max("standby_wait").alias("max_wait_minutes"),
                      F.count_distinct("ride_id").alias("rides_tracked"), F.count(F.lit(1)).alias("polls"))
                 .withColumn("collected_date", F.to_date("wait_hour")))
        commit(spark, board_dir, {BOARD: write_load(stats, board_dir, BOARD)}, marks={SEEN: now.number},
               remove={BOARD: old if everything else parts_of(old, changed.__contains__)})
    follow_commits(spark, warehouse, f"{board_dir}/_checkpoint", update)
    return read_parts(spark, board_dir, BOARD, contents(spark, board_dir).tables.get(BOARD, {}), HOURLY_SCHEMA).drop("collected_date")


def stream_raw_wait_times(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw wait files as a stream, oldest file first, with the fixed schema."""
    return landing.stream_envelopes(spark, path, RAW_WAIT_TIMES, "parquet", max_files_per_trigger)


def _run(df: DataFrame, fn, checkpoint: str, mode: str) -> None:
    q = (df.writeStream.outputMode(mode).foreachBatch(fn)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_current_ride_status(spark: SparkSession, raw_path: str, board_base: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each ride's latest status: per batch, max-merge into the board."""
    use_utc(spark)
    src = stream_raw_wait_times(spark, raw_path, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        old = storage.read_current(spark, board_base)
        incoming = batch.select(*BOARD_COLUMNS)
        rows = incoming if old is None else old.select(*BOARD_COLUMNS).unionByName(incoming)
        storage.publish(latest_per_ride(rows), board_base)

    _run(src, merge, checkpoint, "append")
    current = storage.read_current(spark, board_base)
    return current if current is not None else spark.createDataFrame([], _board_schema())


def _board_schema() -> str:
    return ("ride_id string, ride_name string, park_id string, status string, standby_wait int, "
            "lightning_lane_state string, collected_at timestamp")


def run_park_hourly_stats(spark: SparkSession, raw_path: str, parks: DataFrame, updates_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          late_after: str | None = None) -> DataFrame:
    """Per-park hourly operating-wait statistics, updated as rows arrive.

    A streaming aggregation keeps each (hour, park)'s running totals and its
    set of ride ids in the state store (fault tolerant through the
    checkpoint). Update mode emits only the hours a batch changed, with
    their full current figures; each batch writes them to its own folder (a
    replay writes an identical attempt beside it), so a restart never double
    counts. The board is the newest emitted row per (hour, park).

    By default there is no watermark: late rows always count, and the state
    keeps one entry per park-hour ever seen. ``late_after`` (for example
    ``"3 days"``) sets a watermark on ``collected_at`` instead: hours older
    than the newest poll time minus that delay are final, their state is
    evicted and rows arriving for them are ignored, which bounds the state of
    a stream that runs for years.
    """
    use_utc(spark)
    src = stream_raw_wait_times(spark, raw_path, max_files_per_trigger)
    if late_after:
        # a watermark evicts state only for keys grouped on a window of the event time;
        # a one-hour tumbling window starts on the UTC hour, like hour_bucket
        src = src.withWatermark("collected_at", late_after)
        hour = F.window("collected_at", "1 hour")
    else:
        hour = hour_bucket("collected_at")
    dim = bounded_broadcast(parks.select("park_id", "park_name"))
    rows = (src.where((F.col("status") == "OPERATING") & F.col("standby_wait").isNotNull())
            .join(dim, "park_id", "left"))
    stats = (rows.groupBy(hour.alias("_hour"), "park_name")
             .agg(F.sum(F.col("standby_wait").cast("long")).alias("_total"), F.count(F.lit(1)).alias("polls"),
                  F.max("standby_wait").alias("max_wait_minutes"), F.collect_set("ride_id").alias("_rides"))
             .withColumn("wait_hour", F.col("_hour.start") if late_after else F.col("_hour"))
             .select("wait_hour", "park_name", mean_half_up(F.col("_total"), F.col("polls")).alias("avg_wait_minutes"),
                     "max_wait_minutes", F.size("_rides").cast("long").alias("rides_tracked"), "polls"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch writes a second, identical attempt folder; readers take either
        batch.write.mode("errorifexists").parquet(f"{updates_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    _run(stats, emit, checkpoint, "update")
    return read_park_hourly_board(spark, updates_path)


BOARD_FIGURES = ["avg_wait_minutes", "max_wait_minutes", "rides_tracked", "polls"]


def _newest_per_hour(log: DataFrame) -> DataFrame:
    """The row of the latest batch per (hour, park), keeping that batch id."""
    latest = (log.groupBy("wait_hour", "park_name")
              .agg(F.max_by(F.struct("batch_id", *BOARD_FIGURES), "batch_id").alias("b")))
    return latest.select("wait_hour", "park_name", "b.batch_id", *[f"b.{c}" for c in BOARD_FIGURES])


def _board_rows(spark: SparkSession, updates_path: str, compacted_base: str | None) -> DataFrame | None:
    """Newest row per (hour, park) with its batch id: the compacted board (if
    any) plus only the logged batches after it, read by partition pruning."""
    base = storage.read_current(spark, compacted_base) if compacted_base else None
    if not storage.exists(spark, updates_path):
        return base
    log = spark.read.parquet(updates_path).drop("attempt")
    if base is not None:
        upto = base.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            log = log.where(F.col("batch_id") > F.lit(upto))
        log = log.select("wait_hour", "park_name", "batch_id", *BOARD_FIGURES).unionByName(
            base.select("wait_hour", "park_name", "batch_id", *BOARD_FIGURES))
    return _newest_per_hour(log)


def read_park_hourly_board(spark: SparkSession, updates_path: str, compacted_base: str | None = None) -> DataFrame:
    """Current figures per (hour, park): the row of the latest batch that emitted it."""
    rows = _board_rows(spark, updates_path, compacted_base)
    if rows is None:
        return spark.createDataFrame([], "wait_hour timestamp, park_name string, avg_wait_minutes double, "
                                         "max_wait_minutes int, rides_tracked bigint, polls bigint")
    return rows.select("wait_hour", "park_name", *BOARD_FIGURES)


def compact_park_hourly_board(spark: SparkSession, updates_path: str, compacted_base: str) -> None:
    """Publish the current board, with the last batch id it includes, as a new
    version under ``compacted_base``.

    Reads then take that version plus the batches logged after it, so their
    cost follows the board and the recent log, not the stream's whole
    history. Logged batches and earlier versions are left in place.
    """
    rows = _board_rows(spark, updates_path, compacted_base)
    if rows is not None:
        storage.publish(rows, compacted_base)
