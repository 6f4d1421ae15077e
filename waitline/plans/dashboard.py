"""Staging views, marts and dashboard summaries over a tables folder.

Each function takes ``(spark, tables_dir)`` plus optional parameters and
returns the lazily planned result. ``as_of`` defaults to midnight after the
newest loaded day, so a replay of historical tables has a full lookback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators import marts, reports, staging
from waitline.plans.inputs import Inputs, end_of_latest_day


def _as_of(inputs: Inputs, as_of):
    return as_of if as_of is not None else end_of_latest_day(inputs.raw_wait_times)


def stg_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).stg_wait_times()


def stg_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return staging.stg_forecast(i.raw_forecast, i.parks)


def stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).stg_weather()


def mart_wait_times_by_park(spark: SparkSession, tables_dir: str, as_of=None,
                            lookback_hours: int | None = marts.LOOKBACK_HOURS) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return marts.mart_wait_times_by_park(i.stg_wait_times(), _as_of(i, as_of), lookback_hours)


def mart_wait_times_by_ride(spark: SparkSession, tables_dir: str, as_of=None,
                            lookback_hours: int | None = marts.LOOKBACK_HOURS) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return marts.mart_wait_times_by_ride(i.stg_wait_times(), _as_of(i, as_of), lookback_hours)


def hourly_operating_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.hourly_operating_waits(Inputs(spark, tables_dir).stg_wait_times())


def mart_weather_vs_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return marts.mart_weather_vs_wait_times(i.stg_wait_times(), i.stg_weather())


def overall_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.overall_kpis(mart_wait_times_by_park(spark, tables_dir, as_of))


def dashboard_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return reports.dashboard_history(i.raw_wait_times, i.parks)


def park_ranking(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return reports.park_ranking(mart_wait_times_by_park(spark, tables_dir, as_of))


def hourly_park_pivot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Hour x park matrix over the park mart; one column per directory park."""
    i = Inputs(spark, tables_dir)
    names = [r[0] for r in i.parks.select("park_name").distinct().collect()]
    return reports.hourly_park_pivot(mart_wait_times_by_park(spark, tables_dir, as_of), names)


def top_rides(spark: SparkSession, tables_dir: str, as_of=None, k: int = reports.TOP_RIDES) -> DataFrame:
    return reports.top_rides(mart_wait_times_by_ride(spark, tables_dir, as_of), k)


def newest_date_with(raw: DataFrame, usable) -> dt.date | None:
    """The newest ``collected_date`` that has a row ``usable`` lets pass.

    The newest date comes from the date column alone. From there one day is looked
    at, then two, four and so on, so the history before isn't read.
    """
    first, last = raw.agg(F.min("collected_date"), F.max("collected_date")).first()
    days = 1
    while last is not None:
        since = last - dt.timedelta(days=days - 1)
        found = usable(raw.where(F.col("collected_date") >= F.lit(since))).agg(F.max("collected_date")).first()[0]
        if found is not None or since <= first:
            return found
        days *= 2
    return None


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest date with an operating wait is aggregated."""
    i = Inputs(spark, tables_dir)
    stg, weather = i.stg_wait_times(), i.stg_weather()
    newest = newest_date_with(i.raw_wait_times, lambda rows: marts.filter_operating(marts.filter_reported_waits(rows)))
    return reports.latest_conditions(marts.mart_weather_vs_wait_times(stg.where(F.col("collected_date") == F.lit(newest)), weather))


def park_temperature_series(spark: SparkSession, tables_dir: str, park: str | None = None) -> DataFrame:
    """Default park: the first directory row by park name."""
    i = Inputs(spark, tables_dir)
    if park is None:
        park = i.parks.agg(F.min("park_name")).first()[0]
    return reports.park_temperature_series(mart_weather_vs_wait_times(spark, tables_dir), park)


def dashboard_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    park_mart = mart_wait_times_by_park(spark, tables_dir, as_of)
    latest = latest_conditions(spark, tables_dir)
    return reports.dashboard_metrics(park_mart, latest)


def park_hourly_history(spark: SparkSession, tables_dir: str, parks: list[str] | None = None,
                        start=None, end=None) -> DataFrame:
    """The park mart's figures for chosen parks over ``[start, end)``, no lookback."""
    i = Inputs(spark, tables_dir)
    waits = marts.filter_reported_waits(i.stg_wait_times())
    if start is not None:
        waits = waits.where(F.col("collected_at") >= marts.as_of_column(start))
    if end is not None:
        waits = waits.where(F.col("collected_at") < marts.as_of_column(end))
    if parks is not None:
        waits = waits.where(F.col("park_name").isin(list(parks)))
    return marts.park_hour_stats(waits)
