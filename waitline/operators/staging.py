"""Staging views: row-preserving enrichment of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket, temp_category, wait_category, weather_condition
from waitline.schemas import FORECAST_COLUMNS, WAIT_COLUMNS, WEATHER_COLUMNS
from waitline.sources.tables import with_park_name


def stg_wait_times(raw_wait_times: DataFrame, parks: DataFrame) -> DataFrame:
    """Raw wait rows plus ``park_name`` and ``wait_category``; drops no row."""
    return (with_park_name(raw_wait_times.select(*WAIT_COLUMNS), parks)
            .select(*WAIT_COLUMNS, "park_name", wait_category("standby_wait").alias("wait_category")))


def stg_forecast(raw_forecast: DataFrame, parks: DataFrame) -> DataFrame:
    """Raw forecast rows plus park name, UTC forecast hour and local weekday/hour.

    Weekday and hour come from ``forecasted_local`` (the park's wall clock as
    the feed gave it), not from the UTC instant.
    """
    base = raw_forecast.select(*FORECAST_COLUMNS)
    return (with_park_name(base, parks)
            .select("ride_id", "ride_name", "park_id", "forecasted_time", "wait_time",
                    "percentage", "collected_at", "park_name",
                    hour_bucket("forecasted_time").alias("forecast_hour"),
                    F.date_format("forecasted_local", "EEE").alias("day_of_week"),
                    F.hour("forecasted_local").cast("int").alias("hour_of_day")))


def stg_weather(raw_weather: DataFrame) -> DataFrame:
    """Raw weather readings plus reading hour and the two weather labels."""
    return raw_weather.select(
        *WEATHER_COLUMNS,
        hour_bucket("collected_at").alias("weather_hour"),
        weather_condition("precipitation_mm", "weather_code").alias("weather_condition"),
        temp_category("temperature_f").alias("temp_category"))
