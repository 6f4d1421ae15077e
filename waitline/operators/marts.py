"""The three marts and their building blocks (filters, grouped statistics).

Each mart filters differently on purpose: the park mart keeps every status,
the ride mart keeps operating polls, and the weather mart has no lookback.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.columns import VERY_LONG_WAIT, hour_bucket, wait_mean
from waitline.sources.tables import bounded_broadcast

LOOKBACK_HOURS = 24


def as_of_column(as_of) -> Column:
    """A timestamp literal for ``as_of``: datetime, ISO text, or None for now.

    ``current_timestamp`` is fixed once per query, so one refresh sees one
    cut-off everywhere.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return F.lit(as_of).cast("timestamp")
    return F.to_timestamp(F.lit(str(as_of)))


def filter_reported_waits(df: DataFrame) -> DataFrame:
    """Drop rows without a posted wait; a wait of 0 stays."""
    return df.where(F.col("standby_wait").isNotNull())


def filter_operating(df: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly OPERATING (NULL status is dropped)."""
    return df.where(F.col("status") == "OPERATING")


def filter_lookback(df: DataFrame, as_of=None, lookback_hours: int | None = LOOKBACK_HOURS) -> DataFrame:
    """Keep ``collected_at >= as_of - lookback_hours``, inclusive, no upper bound.

    A matching bound on ``collected_date`` lets a date-partitioned table skip
    whole partitions. ``lookback_hours=None`` turns the filter off.
    """
    if lookback_hours is None:
        return df
    cutoff = as_of_column(as_of) - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    out = df.where(F.col("collected_at") >= cutoff)
    if "collected_date" in df.columns:
        out = out.where(F.col("collected_date") >= F.to_date(cutoff))
    return out


def wait_stats(waits: DataFrame, keys: list) -> DataFrame:
    """Grouped mean (half-up, 6 places), max and min wait, and row count."""
    return waits.groupBy(*keys).agg(
        wait_mean("standby_wait").alias("avg_wait_minutes"),
        F.max("standby_wait").alias("max_wait_minutes"),
        F.min("standby_wait").alias("min_wait_minutes"),
        F.count(F.lit(1)).alias("rows"))


def park_hour_stats(waits: DataFrame) -> DataFrame:
    """Per park name and UTC hour: the park mart's figures over ``waits``."""
    return (waits.groupBy("park_name", hour_bucket("collected_at").alias("hour_collected"))
            .agg(F.count_distinct("ride_id").alias("total_rides"),
                 wait_mean("standby_wait").alias("avg_wait_minutes"),
                 F.max("standby_wait").alias("max_wait_minutes"),
                 F.min("standby_wait").alias("min_wait_minutes"),
                 F.count_if(F.col("status") == "OPERATING").alias("rides_operating"),
                 F.count_if(F.col("status") == "CLOSED").alias("rides_closed")))


def mart_wait_times_by_park(stg: DataFrame, as_of=None, lookback_hours: int | None = LOOKBACK_HOURS) -> DataFrame:
    """Per park and hour over the lookback: distinct rides, mean/max/min wait,
    and operating and closed *row* counts. No status filter."""
    return park_hour_stats(filter_lookback(filter_reported_waits(stg), as_of, lookback_hours))


def mart_wait_times_by_ride(stg: DataFrame, as_of=None, lookback_hours: int | None = LOOKBACK_HOURS) -> DataFrame:
    """Per ride id, ride name and park over the lookback's operating polls.

    The name is a grouping key, so a renamed ride splits into two rows.
    """
    waits = filter_lookback(filter_operating(filter_reported_waits(stg)), as_of, lookback_hours)
    return (waits.groupBy("ride_id", "ride_name", "park_name")
            .agg(F.count(F.lit(1)).alias("total_snapshots"),
                 wait_mean("standby_wait").alias("avg_wait_minutes"),
                 F.max("standby_wait").alias("max_wait_minutes"),
                 F.min("standby_wait").alias("min_wait_minutes"),
                 F.count_if(F.col("standby_wait") > VERY_LONG_WAIT).alias("very_long_wait_count")))


def hourly_operating_waits(stg: DataFrame) -> DataFrame:
    """Per UTC hour and park over all history: mean and max operating wait and
    distinct rides reporting."""
    waits = filter_operating(filter_reported_waits(stg))
    return (waits.groupBy(hour_bucket("collected_at").alias("wait_hour"), "park_name")
            .agg(wait_mean("standby_wait").alias("avg_wait_minutes"),
                 F.max("standby_wait").alias("max_wait_minutes"),
                 F.count_distinct("ride_id").alias("rides_tracked")))


WEATHER_MART_COLUMNS = ["wait_hour", "park_name", "avg_wait_minutes", "max_wait_minutes", "rides_tracked",
                        "temperature_f", "humidity_pct", "precipitation_mm", "weather_condition",
                        "temp_category", "wind_speed_kmh"]


def join_weather_on_hour(hourly: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Left equi-join of hourly waits to every weather reading of the hour.

    No location key and no de-duplication: n readings give n rows. The
    weather side holds one row per reading (hours x readings per hour); it
    is broadcast only when its row count is proven small.
    """
    weather = stg_weather.select("weather_hour", "temperature_f", "humidity_pct", "precipitation_mm",
                                 "weather_condition", "temp_category", "wind_speed_kmh")
    joined = hourly.join(bounded_broadcast(weather), hourly["wait_hour"] == weather["weather_hour"], "left")
    return joined.select(*WEATHER_MART_COLUMNS)


def mart_weather_vs_wait_times(stg: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Hourly operating waits per park with each reading of that hour; aggregated
    before the join so the join sees one row per park and hour."""
    return join_weather_on_hour(hourly_operating_waits(stg), stg_weather)
