"""Each query with reference SQL returns the same rows as DuckDB, on sf0.01
and on the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from tests.compare import duck, duck_rows, numeric_equal, spark_rows
from waitline.plans import analysis, dashboard, sql

QUERIES = {
    "stg_wait_times": dashboard.stg_wait_times,
    "stg_weather": dashboard.stg_weather,
    "stg_forecast": dashboard.stg_forecast,
    "mart_wait_times_by_park": dashboard.mart_wait_times_by_park,
    "mart_wait_times_by_ride": dashboard.mart_wait_times_by_ride,
    "hourly_operating_waits": dashboard.hourly_operating_waits,
    "mart_weather_vs_wait_times": dashboard.mart_weather_vs_wait_times,
    "overall_kpis": dashboard.overall_kpis,
    "park_ranking": dashboard.park_ranking,
    "top_rides": dashboard.top_rides,
    "latest_conditions": dashboard.latest_conditions,
    "park_daily_kpis": analysis.park_daily_kpis,
    "park_hour_of_day_profile": analysis.park_hour_of_day_profile,
    "peak_hour_per_park_day": analysis.peak_hour_per_park_day,
    "daily_ride_summary": analysis.daily_ride_summary,
    "data_quality_report": analysis.data_quality_report,
    "duplicate_load_report": analysis.duplicate_load_report,
}


_CONNECTIONS = {}


def _con(tables_dir):
    if tables_dir not in _CONNECTIONS:
        _CONNECTIONS[tables_dir] = duck(tables_dir)
    return _CONNECTIONS[tables_dir]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in sql.available() if n in QUERIES))
def test_matches_reference_sql(spark, data_dir, tables, name):
    tables_dir = os.path.join(data_dir, tables)
    got = spark_rows(QUERIES[name](spark, tables_dir))
    want = duck_rows(_con(tables_dir), sql.load(name))
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    if not numeric_equal(got, want):
        diffs = [(a, b) for a, b in zip(got, want) if not numeric_equal([a], [b])][:3]
        pytest.fail(f"{name}: rows differ, e.g. {diffs}")
