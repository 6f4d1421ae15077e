"""The marts and summaries on a small hand-computed case (made-up rows)."""

import datetime as dt

from waitline.functions.columns import mean_half_up
from waitline.operators import marts, reports, staging
from waitline.schemas import RAW_WAIT_TIMES, RAW_WEATHER

AS_OF = dt.datetime(2026, 4, 6, 12, 30, tzinfo=dt.timezone.utc)


def ts(m, d, h, mi, s=0):
    return dt.datetime(2026, m, d, h, mi, s, tzinfo=dt.timezone.utc)


WAITS = [
    ("a", "Alpha", "p0", "OPERATING", 60, ts(4, 6, 10, 5)),
    ("a", "Alpha", "p0", "OPERATING", 60, ts(4, 6, 10, 35)),
    ("b", "Beta", "p0", "OPERATING", 65, ts(4, 6, 10, 5)),
    ("c", "Gamma", "p0", "CLOSED", None, ts(4, 6, 10, 5)),
    ("d", "Delta", "p0", "CLOSED", 0, ts(4, 6, 11, 5)),
    ("a", "Alpha II", "p0", "OPERATING", 15, ts(4, 6, 11, 5)),
    ("e", "Echo", "px", "OPERATING", 30, ts(4, 6, 11, 5)),
    ("f", "Fox", "p1", "DOWN", 20, ts(4, 6, 11, 5)),
    ("g", "Golf", "p1", "OPERATING", 10, ts(4, 5, 12, 30)),
    ("g", "Golf", "p1", "OPERATING", 90, ts(4, 5, 12, 29, 59)),
]
WEATHER = [
    (ts(4, 6, 10, 1), 85.0, 60, 0.0, 3, 8.0),
    (ts(4, 6, 10, 31), 84.9, 70, 0.2, 95, 20.0),
    (ts(4, 5, 12, 1), None, None, None, None, None),
]
# Made-up park directory for the test.
PARKS = [("p0", "North Park", "UTC"), ("p1", "East Park", "UTC"), ("p2", "South Park", "UTC"),
         ("p3", "West Park", "UTC")]


def frames(spark):
    w = spark.createDataFrame([(r[0], r[1], r[2], r[3], r[4], None, None, r[5], r[5].date()) for r in WAITS],
                              RAW_WAIT_TIMES)
    x = spark.createDataFrame([r + (r[0].date(),) for r in WEATHER], RAW_WEATHER)
    p = spark.createDataFrame(PARKS, "park_id string, park_name string, time_zone string")
    return staging.stg_wait_times(w, p), staging.stg_weather(x)


def test_park_mart(spark):
    stg, _ = frames(spark)
    got = {(r.park_name, r.hour_collected.hour): (r.total_rides, r.avg_wait_minutes, r.max_wait_minutes,
                                                  r.min_wait_minutes, r.rides_operating, r.rides_closed)
           for r in marts.mart_wait_times_by_park(stg, AS_OF).collect()}
    assert got == {("East Park", 11): (1, 20.0, 20, 20, 0, 0), ("North Park", 11): (2, 7.5, 15, 0, 1, 1),
                   (None, 11): (1, 30.0, 30, 30, 1, 0), ("North Park", 10): (2, 61.666667, 65, 60, 3, 0),
                   ("East Park", 12): (1, 10.0, 10, 10, 1, 0)}


def test_ride_mart_and_top(spark):
    stg, _ = frames(spark)
    ride = marts.mart_wait_times_by_ride(stg, AS_OF)
    got = sorted((r.ride_id, r.ride_name, r.total_snapshots, r.avg_wait_minutes, r.very_long_wait_count)
                 for r in ride.collect())
    assert got == [("a", "Alpha", 2, 60.0, 0), ("a", "Alpha II", 1, 15.0, 0), ("b", "Beta", 1, 65.0, 1),
                   ("e", "Echo", 1, 30.0, 0), ("g", "Golf", 1, 10.0, 0)]
    top = reports.top_rides(ride, 3).collect()
    assert [(r.rank, r.ride_name) for r in top] == [(1, "Beta"), (2, "Alpha"), (3, "Echo")]


def test_weather_mart_and_summaries(spark):
    stg, wx = frames(spark)
    wm = marts.mart_weather_vs_wait_times(stg, wx)
    rows = sorted(((r.wait_hour.isoformat(), r.park_name or "", r.avg_wait_minutes, r.temperature_f,
                    r.weather_condition, r.temp_category) for r in wm.collect()), key=str)
    assert ("2026-04-06T10:00:00", "North Park", 61.666667, 85.0, "CLOUDY", "HOT") in rows
    assert ("2026-04-06T10:00:00", "North Park", 61.666667, 84.9, "RAINY", "WARM") in rows
    assert ("2026-04-05T12:00:00", "East Park", 50.0, None, "CLEAR", "COOL") in rows
    latest = reports.latest_conditions(wm).collect()
    assert len(latest) == 1 and latest[0].temperature_f is None
    park_mart = marts.mart_wait_times_by_park(stg, AS_OF)
    k = reports.overall_kpis(park_mart).first()
    assert (k.total_snapshots, k.peak_wait_minutes, k.parks_tracked) == (5, 65, 2)
    assert abs(k.avg_wait_minutes - 25.8333334) < 1e-9
    rank = reports.park_ranking(park_mart).collect()
    assert [r.park_name for r in rank] == ["North Park", "East Park"]
    assert abs(rank[0].avg_wait_minutes - 34.5833335) < 1e-9
    series = reports.park_temperature_series(wm, "North Park").count()
    assert series == 2
    metrics = {r.metric: r.value for r in reports.dashboard_metrics(park_mart, latest_conditions_of(wm)).collect()}
    assert metrics["total_snapshots"] == "5" and metrics["peak_wait"] == "65 min"
    assert metrics["temperature"] is None


def latest_conditions_of(wm):
    return reports.latest_conditions(wm)


def test_mean_half_up_is_exact(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    from pyspark.sql import functions as F
    random.seed(3)
    groups = [[random.randint(-20, 300) for _ in range(random.randint(1, 9))] for _ in range(300)]
    groups += [[1, 2], [1, 1, 2], [0, 0, 1], [-1, -2], [5] * 7]
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_half_up(F.sum("v"), F.count("v")).alias("m")).collect()}
    for g, vals in enumerate(groups):
        want = float((Decimal(sum(vals)) / Decimal(len(vals))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
        assert got[g] == want, (vals, got[g], want)
