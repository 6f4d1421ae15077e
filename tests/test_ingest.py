"""Payload validation and flattening on hand-written documents.

All documents below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from waitline.operators import ingest
from waitline.schemas import LIVE_ENVELOPE, WEATHER_ENVELOPE

T0 = dt.datetime(2026, 4, 6, 14, 0, tzinfo=dt.timezone.utc)

GOOD_BODY = {"liveData": [
    {"id": "a", "name": "Alpha", "entityType": "ATTRACTION", "status": "OPERATING",
     "queue": {"STANDBY": {"waitTime": 45},
               "RETURN_TIME": {"state": "AVAILABLE", "returnStart": "2026-04-06T14:00:00-04:00"}},
     "forecast": [{"time": "2026-04-06T10:00:00-04:00", "waitTime": 40, "percentage": 35},
                  {"time": "2026-04-06T21:00:00-04:00", "waitTime": 20, "percentage": 18}]},
    {"id": "b", "name": "Beta", "entityType": "ATTRACTION", "status": "CLOSED",
     "queue": {"STANDBY": {"waitTime": None}}, "forecast": []},
    {"id": "c", "name": "Gamma", "entityType": "ATTRACTION", "unknownKey": 1},
    {"id": "s", "name": "Parade", "entityType": "SHOW",
     "forecast": [{"time": "2026-04-06T10:00:00-04:00", "waitTime": 5, "percentage": 1}]},
]}


def live(spark, bodies):
    rows = [(i + 1, "p0", T0, T0, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LIVE_ENVELOPE)


def test_good_document_flattens(spark):
    env = live(spark, [GOOD_BODY])
    waits = ingest.wait_rows(env).orderBy("ride_id").collect()
    assert [r.ride_id for r in waits] == ["a", "b", "c"]
    assert waits[0].standby_wait == 45 and waits[0].lightning_lane_state == "AVAILABLE"
    assert waits[0].lightning_lane_return_start == dt.datetime(2026, 4, 6, 18, 0)
    assert waits[1].standby_wait is None and waits[2].status is None
    fc = ingest.forecast_rows(env).orderBy("forecasted_time").collect()
    assert len(fc) == 2
    assert fc[1].forecasted_time == dt.datetime(2026, 4, 7, 1, 0)
    assert fc[1].forecasted_local == dt.datetime(2026, 4, 6, 21, 0)
    assert ingest.invalid_live_report(env).count() == 0


@pytest.mark.parametrize("body,reason", [
    ("<html>502</html>", "not_json"),
    ("[1, 2]", "not_json"),
    ({}, "no_live_data"),
    ({"liveData": None}, "no_live_data"),
    ({"liveData": [{"id": "x", "name": "X"}]}, "no_entity_type"),
    ({"liveData": [{"name": "X", "entityType": "ATTRACTION"}]}, "no_id_or_name"),
    ({"liveData": [{"id": "x", "name": "X", "entityType": "ATTRACTION",
                    "forecast": [{"time": "2026-04-06T10:00:00-04:00", "waitTime": 5}]}]}, "bad_forecast_entry"),
    ({"liveData": [{"id": "x", "name": "X", "entityType": "ATTRACTION",
                    "queue": {"STANDBY": {"waitTime": 5.5}}}]}, "bad_number"),
    ({"liveData": [{"id": "x", "name": "X", "entityType": "ATTRACTION",
                    "queue": {"STANDBY": {"waitTime": "7"}}}]}, "bad_number"),
    ({"liveData": [{"id": "x", "name": "X", "entityType": "ATTRACTION",
                    "forecast": [{"time": "2026-04-06 10:00", "waitTime": 5, "percentage": 1}]}]}, "bad_time"),
])
def test_rejections(spark, body, reason):
    got = ingest.invalid_live_report(live(spark, [body])).collect()
    assert [r.reason for r in got] == [reason]


def test_nulls_and_non_attractions_pass(spark):
    body = {"liveData": [
        {"id": "x", "name": None, "entityType": "ATTRACTION", "queue": None, "forecast": None, "status": None},
        {"name": "Snack cart", "entityType": "RESTAURANT"},
        {"id": "y", "name": "Y", "entityType": None},
    ]}
    env = live(spark, [body])
    assert ingest.invalid_live_report(env).count() == 0
    rows = ingest.wait_rows(env).collect()
    assert len(rows) == 1 and rows[0].ride_name is None and rows[0].standby_wait is None


def test_truncated_poll_drops_whole_poll(spark):
    env = live(spark, [GOOD_BODY, '{"liveData": [{"id": "z"'])
    assert ingest.wait_rows(env, per_poll=True).count() == 0
    assert ingest.wait_rows(env, per_poll=False).count() == 3


def test_weather(spark):
    good = {"current": {"temperature_2m": 85.0, "relative_humidity_2m": 60, "precipitation": 0.0,
                        "weather_code": 3, "wind_speed_10m": 8.0}}
    nulls = {"current": {"temperature_2m": None, "relative_humidity_2m": None, "precipitation": None,
                         "weather_code": None, "wind_speed_10m": None}}
    bad = [("oops", "not_json"), ({}, "no_current"),
           ({"current": {"temperature_2m": 80.0}}, "missing_field"),
           ({"current": {**good["current"], "relative_humidity_2m": 60.5}}, "bad_number")]
    bodies = [good, nulls] + [b for b, _ in bad]
    rows = [(i + 1, T0, T0, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    env = spark.createDataFrame(rows, WEATHER_ENVELOPE)
    out = ingest.weather_rows(env).orderBy("payload_id").collect()
    assert len(out) == 2 and out[0].temperature_f == 85.0 and out[0].humidity_pct == 60
    assert out[1].temperature_f is None
    reasons = {r.payload_id: r.reason for r in ingest.invalid_weather_report(env).collect()}
    assert reasons == {3 + i: r for i, (_, r) in enumerate(bad)}
