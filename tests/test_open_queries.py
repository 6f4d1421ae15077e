"""Queries without a fixed output: error bounds, held-out accuracy, round trips."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import  numeric_equal, spark_rows
from waitline.operators import forecasts
from waitline.plans import analysis, dashboard, ingest, jobs, sql


def test_approx_quantiles_within_rank_bound(spark, sf_small):
    got = {r.ride_id: r for r in analysis.approx_wait_quantiles(spark, sf_small).collect()}
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    rows = (raw.where("status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL")
            .groupBy("ride_id").agg(F.sort_array(F.collect_list("standby_wait")).alias("w")).collect())
    for r in rows:
        g, n = got[r.ride_id], len(r.w)
        assert g.polls == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            exact_rank = math.ceil(q * n)
            lo, hi = r.w.index(v) + 1, n - r.w[::-1].index(v)  # ranks holding value v
            slack = max(1, math.ceil(0.01 * n))
            assert lo - slack <= exact_rank <= hi + slack


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_corrected_forecasts_are_closer_to_the_waits(spark, data_dir, tables):
    waits, given = (spark.read.parquet(os.path.join(data_dir, tables, f"{t}.parquet")) for t in ("raw_wait_times", "raw_forecast"))
    split = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    got = analysis.correct_forecasts(spark, os.path.join(data_dir, tables)).cache()
    assert got.count() == given.where((F.col("forecasted_time") >= F.lit(split)) & F.col("ride_id").isNotNull() & F.col("wait_time").isNotNull()).count()
    assert got.where("corrected_wait is null or isnan(corrected_wait)").count() == 0
    actual = forecasts.hourly_actuals(waits).withColumnRenamed("forecast_hour", "hour")
    off = (got.withColumn("hour", F.date_trunc("hour", "forecasted_time")).join(actual, ["ride_id", "hour"])
           .agg(F.avg(F.abs(F.col("corrected_wait") - F.col("actual_wait"))), F.avg(F.abs(F.col("wait_time") - F.col("actual_wait")))).first())
    assert off[0] <= 0.95 * off[1]
    # Waits from the split on must not matter.
    changed = waits.withColumn("standby_wait", F.when(F.col("collected_at") >= F.lit(split), 500).otherwise(F.col("standby_wait")))
    again = forecasts.correct_forecasts(given, changed, split)
    assert again.exceptAll(got).count() == got.exceptAll(again).count() == 0


def test_forecasts_without_a_usual_wait_stay_as_they_are(spark):
    split, early = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, 12, tzinfo=dt.timezone.utc)
    given = spark.createDataFrame([("new", "p", split, early, 30), ("new", "p", split, early, 30), (None, "p", split, early, 5), ("new", "p", split, early, None)],
                                  "ride_id string, park_id string, forecasted_time timestamp, collected_at timestamp, wait_time int")
    waits = spark.createDataFrame([], "ride_id string, status string, standby_wait int, collected_at timestamp")
    got = forecasts.correct_forecasts(given, waits, split).collect()
    assert [(r.ride_id, r.wait_time, r.corrected_wait) for r in got] == [("new", 30, 30.0)] * 2


def test_usual_waits_are_not_sent_to_every_task(spark):
    """There is one for every ride and hour of the day, so they grow with the rides."""
    split, early = dt.datetime(2026, 4, 6, 12, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 30, 12, tzinfo=dt.timezone.utc)
    given = spark.createDataFrame([("a", "p", t, early - dt.timedelta(hours=2), 30) for t in (early, split)],
                                  "ride_id string, park_id string, forecasted_time timestamp, collected_at timestamp, wait_time int")
    waits = spark.createDataFrame([("a", "OPERATING", 50, early)], "ride_id string, status string, standby_wait int, collected_at timestamp")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = forecasts.correct_forecasts(given, waits, split)
        assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
        assert [r.corrected_wait for r in got.collect()] == [50.0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_approx_distinct_within_five_percent(spark, sf_small):
    got = analysis.approx_distinct_rides(spark, sf_small)
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet")).where("ride_id IS NOT NULL")
    parks = spark.read.parquet(os.path.join(sf_small, "parks.parquet"))
    exact = (raw.join(parks, "park_id", "left").groupBy("park_name", "collected_date")
             .agg(F.count_distinct("ride_id").alias("exact"), F.count(F.lit(1)).alias("n")))
    j = got.join(exact, [got.park_name.eqNullSafe(exact.park_name), got.collected_date == exact.collected_date])
    rows = j.collect()
    assert len(rows) == got.count() == exact.count()
    assert all(r.rows == r.n and abs(r.rides - r.exact) <= max(1, 0.05 * r.exact) for r in rows)


def test_predictor_beats_per_ride_mean_on_held_out_days(spark, sf_small):
    scored = analysis.wait_predictor(spark, sf_small)
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    op = raw.where("status = 'OPERATING' AND standby_wait IS NOT NULL AND ride_id IS NOT NULL")
    first_test_day = scored.agg(F.min(F.to_date("collected_at"))).first()[0]
    base = op.where(F.col("collected_date") < F.lit(first_test_day)).groupBy("ride_id").agg(
        F.avg("standby_wait").alias("base"))
    j = scored.join(base, "ride_id", "left").withColumn("base_err", F.abs(F.coalesce("base", F.lit(0.0)) - F.col("standby_wait")))
    m = j.agg(F.avg("abs_error").alias("model"), F.avg("base_err").alias("baseline"), F.count(F.lit(1)).alias("n")).first()
    assert m.n > 100
    assert m.model < m.baseline


def test_clusters_assign_nearest_centre(spark, sf_small):
    out = analysis.ride_profile_clusters(spark, sf_small, k=4).collect()
    x = np.array([r.day_shape for r in out])
    labels = np.array([r.cluster for r in out])
    assert set(labels) <= set(range(4)) and len(out) > 4
    centres = np.array([x[labels == c].mean(axis=0) for c in sorted(set(labels))])
    nearest = np.array(sorted(set(labels)))[np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)]
    assert (nearest == labels).mean() > 0.95


def test_sample_is_reproducible_and_sized(spark, sf_small):
    a = spark_rows(analysis.wait_distribution_sample(spark, sf_small, per_park=200))
    b = spark_rows(analysis.wait_distribution_sample(spark, sf_small, per_park=200))
    assert a == b
    counts = {}
    for r in a:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert all(n <= 200 + 4 * math.sqrt(200) for n in counts.values())
    # every sampled row is an operating poll of the table, with its park's name and wait category
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    parks = spark.read.parquet(os.path.join(sf_small, "parks.parquet")).select("park_id", "park_name")
    polls = (raw.where((F.col("status") == "OPERATING") & F.col("standby_wait").isNotNull())
             .join(parks, "park_id", "left").select("park_name", "ride_id", "collected_at", "standby_wait").distinct())
    sample = analysis.wait_distribution_sample(spark, sf_small, per_park=200)
    same = [sample[c].eqNullSafe(polls[c]) for c in ("park_name", "ride_id", "collected_at", "standby_wait")]
    assert sample.join(polls, same[0] & same[1] & same[2] & same[3], "left_anti").count() == 0
    assert sample.where(F.col("wait_category").isNull()).count() == 0


def test_export_round_trip(spark, sf_small, scratch):
    lines = jobs.export_marts_csv(spark, sf_small, out_dir=scratch)
    park = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/mart_wait_times_by_park")
    assert lines.where("file = 'park'").count() == dashboard.mart_wait_times_by_park(spark, sf_small).count()
    assert park.columns[:2] == ["PARK_NAME", "HOUR_COLLECTED"]
    hours = [r.line.split(",")[1] for r in lines.where("file = 'park'").orderBy("line_no").collect()
             if not r.line.startswith('"')]
    assert hours == sorted(hours, reverse=True)


def test_batch_ingest_drops_polls_with_an_invalid_document(spark, sf_small, scratch):
    got = ingest.ingest_live_payloads(spark, sf_small, warehouse=scratch)
    flat = ingest.flatten_wait_times(spark, sf_small)
    bad_polls = ingest.validate_live_payloads(spark, sf_small).select("collected_at").distinct()
    want = flat.join(bad_polls, "collected_at", "left_anti").drop("payload_id")
    assert numeric_equal(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_park_hourly_history_filters(spark, sf_small):
    allp = dashboard.park_hourly_history(spark, sf_small)
    one = dashboard.park_hourly_history(spark, sf_small, parks=["Lantern Harbor"], start="2026-03-01 00:00:00",
                                        end="2026-03-02 00:00:00")
    want = allp.where("park_name = 'Lantern Harbor' AND hour_collected >= '2026-03-01' AND hour_collected < '2026-03-02'")
    assert spark_rows(one) == spark_rows(want) and one.count() > 0


def test_pivot_matches_mart(spark, sf_small):
    pivot = dashboard.hourly_park_pivot(spark, sf_small).collect()
    mart = {(r.hour_collected, r.park_name): r.avg_wait_minutes
            for r in dashboard.mart_wait_times_by_park(spark, sf_small).collect() if r.park_name}
    for row in pivot:
        d = row.asDict()
        for park, v in d.items():
            if park != "hour_collected":
                assert mart.get((d["hour_collected"], park)) == v


def test_missing_poll_hours_brute_force(spark):
    import datetime as dt
    from waitline.operators.parks import missing_poll_hours
    t0 = dt.datetime(2026, 3, 1, 22, 10)
    # made-up polls: park "a" polls with gaps across midnight, "x" is not in the directory
    polls = [("a", t0), ("a", t0 + dt.timedelta(minutes=20)), ("a", t0 + dt.timedelta(hours=3)),
             ("a", t0 + dt.timedelta(hours=30)), ("x", t0 + dt.timedelta(hours=40)), (None, t0)]
    raw = spark.createDataFrame(polls, "park_id string, collected_at timestamp")
    # "b" is never polled, "a" is listed twice, one row has no id
    parks = spark.createDataFrame([("a", "A"), ("a", "A again"), ("b", "B"), (None, "Nameless")],
                                  "park_id string, park_name string")
    order = lambda r: (r[0] is None, r[0] or "", r[1], r[2])
    got = sorted((tuple(r) for r in missing_poll_hours(raw, parks).collect()), key=order)
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    lo, hi = min(hour(t) for _, t in polls), max(hour(t) for _, t in polls)
    span = [lo + dt.timedelta(hours=i) for i in range(int((hi - lo).total_seconds() // 3600) + 1)]
    seen = {(p, hour(t)) for p, t in polls}
    want = ((pid, name, h) for pid, name in [("a", "A"), ("a", "A again"), ("b", "B"), (None, "Nameless")]
            for h in span if pid is None or (pid, h) not in seen)
    assert got == sorted(want, key=order)
