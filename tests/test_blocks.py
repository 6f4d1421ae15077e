"""The building blocks, each with the rows it must return for a small made-up park."""

import datetime as dt
import json

import pytest

from waitline import schemas
from waitline.plans import blocks, dashboard

DAY = dt.datetime(2026, 4, 6)


def _at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("blocks"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def poll(ride, park, status, wait, at):
        return ride, ride.upper(), park, status, wait, None, None, at, at.date()
    write("parks", [("p1", "Park One", "America/New_York"), ("p2", "Park Two", "UTC")], schemas.PARKS)
    write("raw_wait_times", [
        poll("a", "p1", "OPERATING", 10, _at(10, 5)), poll("a", "p1", "OPERATING", 95, _at(10, 35)), poll("b", "p1", "CLOSED", 0, _at(10, 5)),
        poll("b", "p1", "DOWN", None, _at(11, 5)), poll("c", "p2", "OPERATING", 20, _at(11, 5)), poll("c", "p9", None, 30, _at(11, 6)),
        poll("a", "p1", "OPERATING", 40, _at(9, 0, -2))], schemas.RAW_WAIT_TIMES)
    write("raw_weather", [(_at(10, 15), 80.0, 50, 0.0, 3, 5.0, DAY.date())], schemas.RAW_WEATHER)
    ride = {"id": "a", "name": "A", "entityType": "ATTRACTION", "status": "OPERATING", "queue": {"STANDBY": {"waitTime": 10}},
            "forecast": [{"time": "2026-04-06T12:00:00-04:00", "waitTime": 15, "percentage": 40}]}
    show = {"id": "s", "name": "S", "entityType": "SHOW"}
    write("live_payloads", [(1, "p1", _at(10), _at(10), json.dumps({"liveData": [ride, show]})), (2, "p1", _at(11), _at(11), "oops"),
                            (3, "p2", _at(11), _at(11), "{}")], schemas.LIVE_ENVELOPE)
    current = {"temperature_2m": 80.5, "relative_humidity_2m": 50, "precipitation": 0, "weather_code": 3, "wind_speed_10m": 5.5}
    write("weather_payloads", [(1, _at(10), _at(10), json.dumps({"current": current})), (2, _at(11), _at(11), "[]")], schemas.WEATHER_ENVELOPE)
    return folder


EXPECTED = {
    blocks.scan_live_payloads: [(1, "p1", _at(10), _at(10), 2), (2, "p1", _at(11), _at(11), None), (3, "p2", _at(11), _at(11), None)],
    blocks.scan_weather_payloads: [(1, _at(10), _at(10), 5), (2, _at(11), _at(11), None)],
    blocks.append_wait_times: [("a", "A", "p1", "OPERATING", 10, None, None, _at(10), DAY.date())],
    blocks.append_forecast: [("a", "A", "p1", _at(16), 15, 40, _at(10), _at(12), DAY.date())],
    blocks.append_weather: [(_at(10), 80.5, 50, 0.0, 3, 5.5, DAY.date())],
    blocks.wait_stats: [("Park One", 36.25, 95, 0, 4), ("Park Two", 20.0, 20, 20, 1), (None, 30.0, 30, 30, 1)],
    blocks.distinct_rides: [("Park One", _at(10), 2), ("Park One", _at(9, 0, -2), 1), ("Park Two", _at(11), 1), (None, _at(11), 1)],
    blocks.conditional_counts: [("Park One", _at(10), 2, 1, 1), ("Park One", _at(9, 0, -2), 1, 0, 0), ("Park Two", _at(11), 1, 0, 0), (None, _at(11), 0, 0, 0)],
    blocks.register_staging_views: [("stg_forecast", 0), ("stg_wait_times", 7), ("stg_weather", 1)],
}


@pytest.mark.parametrize("block", EXPECTED, ids=lambda f: f.__name__)
def test_block_returns_these_rows(spark, tables, block):
    if block is blocks.register_staging_views:
        spark.createDataFrame([], schemas.RAW_FORECAST).coalesce(1).write.mode("ignore").parquet(f"{tables}/raw_forecast.parquet")
    assert sorted(map(tuple, block(spark, tables).collect()), key=str) == sorted(EXPECTED[block], key=str)


def test_scanned_table_and_attractions(spark, tables):
    assert blocks.scan_table(spark, tables).count() == 7
    assert [r[0] for r in blocks.scan_table(spark, tables, "parks").orderBy("park_id").collect()] == ["p1", "p2"]
    rows = blocks.filter_attractions(spark, tables).collect()
    assert [r.entity_id for r in rows] == ["a"]


def test_marts_in_display_order(spark, tables):
    assert [(r.hour_collected, r.park_name) for r in blocks.ordered_marts(spark, tables).collect()] == [
        (_at(11), "Park Two"), (_at(11), None), (_at(10), "Park One")]
    assert [r.ride_id for r in blocks.ordered_ride_mart(spark, tables).collect()] == ["a", "c"]
    assert [(r.wait_hour, r.park_name) for r in blocks.ordered_weather_mart(spark, tables).collect()] == [
        (_at(11), "Park Two"), (_at(10), "Park One"), (_at(9, 0, -2), "Park One")]


def test_newest_usable_date_steps_back(spark, tables):
    raw = blocks.scan_table(spark, tables)
    assert dashboard.newest_date_with(raw, lambda rows: rows.where("standby_wait = 40")) == _at(0, 0, -2).date()
    assert dashboard.newest_date_with(raw, lambda rows: rows.where("standby_wait = 20")) == DAY.date()
    assert dashboard.newest_date_with(raw, lambda rows: rows.where("standby_wait = 7")) is None
    assert dashboard.newest_date_with(raw.limit(0), lambda rows: rows) is None
