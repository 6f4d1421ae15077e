"""Writing jobs: streaming resume, idempotent merges, atomic publish, CSV."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import numeric_equal, spark_rows
from waitline.operators import ingest
from waitline.plans import jobs
from waitline.sources.warehouse import read_raw
from waitline.schemas import LIVE_ENVELOPE, RAW_WAIT_TIMES, RAW_WEATHER
from waitline.sources import storage
from waitline.streaming import boards


def split_landing(src: str, dest: str, parts: int) -> list:
    """Cut a landed table into files by landing order (made-up arrival batches)."""
    table = pq.read_table(src).sort_by("landed_at")
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((f"{dest}/part-{i:03d}.parquet", chunk))
    return files


def test_upsert_any_order(spark, sf_small, scratch):
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    late, early = raw.where(F.col("collected_date") >= "2026-03-20"), raw.where(F.col("collected_date") < "2026-03-20")
    a = jobs.merge_current_status(spark, f"{scratch}/a", late)
    a = jobs.merge_current_status(spark, f"{scratch}/a", early)
    b = jobs.merge_current_status(spark, f"{scratch}/b", raw)
    assert spark_rows(a) == spark_rows(b)
    assert a.count() == raw.where("ride_id is not null").select("ride_id").distinct().count()


def test_status_board_stream_matches_batch(spark, sf_small, scratch):
    raw_file = os.path.join(sf_small, "raw_wait_times.parquet")
    table = pq.read_table(raw_file)
    os.makedirs(f"{scratch}/raw")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{scratch}/raw/a.parquet")
    pq.write_table(table.slice(half), f"{scratch}/raw/b.parquet")
    got = boards.run_current_ride_status(spark, f"{scratch}/raw", f"{scratch}/board", f"{scratch}/ck",
                                         max_files_per_trigger=1)
    want = jobs.latest_per_ride(spark.read.parquet(raw_file))
    assert spark_rows(got) == spark_rows(want)


def test_failed_publish_keeps_old_version(spark, scratch):
    base = f"{scratch}/mart"
    storage.publish(spark.range(3), base)
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        storage.publish(bad, base)
    assert storage.read_current(spark, base).count() == 3


def test_csv_quoting(spark, scratch):
    # made-up ride names with a comma, a quote and a non-ASCII letter
    rows = [("r1", 'Say "Hi"', dt.datetime(2026, 4, 6, 21, tzinfo=dt.timezone.utc)),
            ("r2", "Rock, Roll", dt.datetime(2026, 4, 6, 22, tzinfo=dt.timezone.utc)),
            ("r3", "Über", None)]
    df = spark.createDataFrame(rows, "ride_id string, ride_name string, hour timestamp").orderBy("ride_id")
    jobs.write_csv(df, f"{scratch}/out", [F.asc("ride_id")])
    lines = [r.line for r in jobs.read_csv_lines(spark, f"{scratch}/out", "x").orderBy("line_no").collect()]
    assert lines == ['r1,"Say ""Hi""",2026-04-06 21:00:00+00:00', 'r2,"Rock, Roll",2026-04-06 22:00:00+00:00',
                     "r3,Über,"]
    header = open([f"{scratch}/out/{f}" for f in os.listdir(f"{scratch}/out") if f.endswith(".csv")][0],
                  encoding="utf-8").readline().strip()
    assert header == "RIDE_ID,RIDE_NAME,HOUR"


@pytest.mark.parametrize("late_after", [None, "3650 days"])
def test_park_hourly_stream_resumes_and_matches_batch(spark, sf_small, scratch, late_after):
    from waitline.operators import marts, staging
    raw_file = os.path.join(sf_small, "raw_wait_times.parquet")
    parks = spark.read.parquet(os.path.join(sf_small, "parks.parquet"))
    table = pq.read_table(raw_file)
    os.makedirs(f"{scratch}/raw")
    third = table.num_rows // 3
    pq.write_table(table.slice(0, third), f"{scratch}/raw/a.parquet")
    pq.write_table(table.slice(third, third), f"{scratch}/raw/b.parquet")
    boards.run_park_hourly_stats(spark, f"{scratch}/raw", parks, f"{scratch}/upd", f"{scratch}/ck",
                                 max_files_per_trigger=1, late_after=late_after)
    boards.compact_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")
    pq.write_table(table.slice(2 * third), f"{scratch}/raw/c.parquet")  # arrives after a stop
    got = boards.run_park_hourly_stats(spark, f"{scratch}/raw", parks, f"{scratch}/upd", f"{scratch}/ck",
                                       late_after=late_after)
    via_compacted = boards.read_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")
    assert spark_rows(via_compacted) == spark_rows(got)
    boards.compact_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")
    assert spark_rows(boards.read_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")) == spark_rows(got)
    again = boards.run_park_hourly_stats(spark, f"{scratch}/raw", parks, f"{scratch}/upd", f"{scratch}/ck",
                                         late_after=late_after)
    want = marts.hourly_operating_waits(staging.stg_wait_times(spark.read.parquet(raw_file), parks))
    assert numeric_equal(spark_rows(got.drop("polls")), spark_rows(want))
    assert spark_rows(again) == spark_rows(got)


def test_park_hourly_stream_lateness_bound_finalises_old_hours(spark, scratch):
    def poll(ride, wait, at):
        return (ride, ride.upper(), "p0", "OPERATING", wait, None, None, at, at.date())
    recent = dt.datetime(2026, 4, 6, 12, 5, tzinfo=dt.timezone.utc)
    old = dt.datetime(2026, 4, 1, 9, 5, tzinfo=dt.timezone.utc)
    parks = spark.createDataFrame([("p0", "Park Zero")], "park_id string, park_name string")
    # made-up polls: one batch at midday, then a late file with a poll five days older
    spark.createDataFrame([poll("a", 10, recent), poll("b", 30, recent)], RAW_WAIT_TIMES) \
        .coalesce(1).write.parquet(f"{scratch}/raw/1")
    args = (spark, f"{scratch}/raw/*", parks, f"{scratch}/upd", f"{scratch}/ck")
    boards.run_park_hourly_stats(*args, late_after="1 day")
    spark.createDataFrame([poll("a", 50, old), poll("c", 20, recent)], RAW_WAIT_TIMES) \
        .coalesce(1).write.parquet(f"{scratch}/raw/2")
    board = {r.wait_hour: (r.avg_wait_minutes, r.rides_tracked, r.polls)
             for r in boards.run_park_hourly_stats(*args, late_after="1 day").collect()}
    assert board == {dt.datetime(2026, 4, 6, 12): (20.0, 3, 3)}


def test_rebuild_replay_is_idempotent(spark, sf_small, scratch):
    from waitline.plans import ingest as ingest_plans
    a = ingest_plans.rebuild_raw_from_landing(spark, sf_small, warehouse=f"{scratch}/wh")
    rows_a = spark_rows(a)
    b = ingest_plans.rebuild_raw_from_landing(spark, sf_small, warehouse=f"{scratch}/wh")
    assert spark_rows(b) == rows_a
    live = spark.read.parquet(os.path.join(sf_small, "live_payloads.parquet"))
    once = live.dropDuplicates(["park_id", "collected_at", "body"])
    assert len(rows_a) == ingest.wait_rows(once).count()


def test_counts_of_empty_appends_and_marts_are_zero(spark, scratch):
    from waitline.plans.ingest import ingest_live
    # made-up landing: one valid document with no forecasts, so the forecast append is empty
    body = json.dumps({"liveData": [{"id": "a", "name": "Alpha", "entityType": "ATTRACTION", "status": "OPERATING",
                                     "queue": {"STANDBY": {"waitTime": 10}}}]})
    t0 = dt.datetime(2026, 4, 6, 14, 0, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "p0", t0, t0, body)], LIVE_ENVELOPE).write.parquet(f"{scratch}/landing")
    counts = ingest_live(spark, f"{scratch}/landing", f"{scratch}/wh").counts
    assert counts["raw_wait_times"] == 1 and counts["raw_forecast"] == 0
    far = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)  # a cut-off after every poll: lookback marts are empty
    parks = spark.createDataFrame([("p0", "Park Zero", "UTC")], "park_id string, park_name string, time_zone string")
    raw = read_raw(spark, f"{scratch}/wh", "raw_wait_times")
    weather = spark.createDataFrame([], RAW_WEATHER)
    rows = {r.mart: r.row_count for r in
            jobs.publish_marts(jobs.build_marts(raw, weather, parks, far, 24), f"{scratch}/marts").collect()}
    assert rows["mart_wait_times_by_park"] == 0 and rows["mart_wait_times_by_ride"] == 0


def test_cluster_session_needs_a_shared_folder():
    from waitline.session import shared_dir

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:  # stands in for a cluster session with no spark.checkpoint.dir
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_compaction_before_any_batch_is_a_no_op(spark, scratch):
    boards.compact_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")
    assert storage.read_current(spark, f"{scratch}/compacted") is None
    board = boards.read_park_hourly_board(spark, f"{scratch}/upd", f"{scratch}/compacted")
    assert board.count() == 0 and board.columns == ["wait_hour", "park_name", "avg_wait_minutes",
                                                     "max_wait_minutes", "rides_tracked", "polls"]


def test_csv_keeps_spaces_and_order(spark, scratch):
    rows = [(" Made-up ride ", 5), ("b, \"c\"  ", 9), ("d", 7)]
    jobs.write_csv(spark.createDataFrame(rows, "name string, wait int"), f"{scratch}/rides", [F.desc("wait")])
    back = spark.read.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{scratch}/rides")
    assert [tuple(r) for r in back.collect()] == [(n, str(w)) for n, w in sorted(rows, key=lambda r: -r[1])]


def test_incremental_weather_mart_outlives_the_catalog_and_takes_late_rows(spark, sf_small, scratch):
    from waitline.plans import dashboard
    waits = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    weather = spark.read.parquet(os.path.join(sf_small, "raw_weather.parquet"))
    late = F.col("collected_date").isin("2026-03-01", "2026-03-10") & (F.hour("collected_at") < 18)
    weather.write.partitionBy("collected_date").parquet(f"{scratch}/weather")
    for load in (waits.where(~late), waits.where(late)):
        load.write.mode("append").partitionBy("collected_date").parquet(f"{scratch}/waits")
        session = spark.newSession()
        got = jobs.refresh_weather_mart_incremental(session, f"{scratch}/waits", f"{scratch}/weather",
                                                    session.read.parquet(os.path.join(sf_small, "parks.parquet")), f"{scratch}/mart")
    assert numeric_equal(spark_rows(got), spark_rows(dashboard.mart_weather_vs_wait_times(spark, sf_small)))
