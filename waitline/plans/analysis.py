"""Analysis queries over a tables folder: park and ride history, forecasts,
weather effects, data quality and approximate statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from waitline.operators import forecasts, marts, outages, parks, quality, rides, weather
from waitline.plans.inputs import Inputs, end_of_latest_day


def park_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return parks.park_daily_kpis(i.raw_wait_times, i.parks)


def park_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return parks.park_hour_of_day_profile(i.raw_wait_times, i.parks)


def peak_hour_per_park_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return parks.peak_hour_per_park_day(i.raw_wait_times, i.parks)


def crowd_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parks.crowd_index(park_daily_kpis(spark, tables_dir))


def missing_poll_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return parks.missing_poll_hours(i.raw_wait_times, i.parks)


def approx_distinct_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return parks.approx_distinct_rides(i.raw_wait_times, i.parks)


def ride_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.ride_catalog(i.raw_wait_times, i.parks)


def ride_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.ride_name_history(Inputs(spark, tables_dir).raw_wait_times)


def ride_outage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.ride_outage_episodes(i.raw_wait_times, i.parks)


def outage_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether guests wait longer elsewhere in the park while a ride is down."""
    i = Inputs(spark, tables_dir)
    return outages.outage_spillover(i.raw_wait_times, i.parks)


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the supplied forecasts beat repeating last week's waits."""
    i = Inputs(spark, tables_dir)
    return forecasts.forecast_skill(i.raw_forecast, i.raw_wait_times, i.parks)


def correct_forecasts(spark: SparkSession, tables_dir: str, split: dt.datetime | None = None) -> DataFrame:
    """Forecasts of the last seven days (or from ``split`` on), corrected by what was known before."""
    i = Inputs(spark, tables_dir)
    end = split or end_of_latest_day(i.raw_wait_times)
    if end is None:
        end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    elif split is None:
        end -= dt.timedelta(days=7)
    return forecasts.correct_forecasts(i.raw_forecast, i.raw_wait_times, end)


def build_wait_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ride-hour's wait with everything known before it, to train wait models on."""
    i = Inputs(spark, tables_dir)
    return forecasts.wait_features(i.raw_wait_times, i.raw_forecast, hourly_weather(spark, tables_dir), i.parks)


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.status_transitions(i.raw_wait_times, i.parks)


def ride_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.ride_uptime_daily(i.raw_wait_times, i.parks)


def daily_ride_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.daily_ride_summary(i.raw_wait_times, i.parks)


def ride_rank_within_park_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.ride_rank_within_park_daily(daily_ride_summary(spark, tables_dir))


def ride_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.ride_rolling_average(Inputs(spark, tables_dir).raw_wait_times)


def wait_spikes(spark: SparkSession, tables_dir: str, jump: int = 30) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.wait_spikes(i.raw_wait_times, i.parks, jump)


def top_rides_per_park(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return rides.top_rides_per_park(Inputs(spark, tables_dir).stg_wait_times(), k)


def wait_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return rides.wait_anomalies(i.raw_wait_times, i.parks)


def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.approx_wait_quantiles(Inputs(spark, tables_dir).raw_wait_times)


def latest_forecast_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.latest_forecast_per_hour(Inputs(spark, tables_dir).raw_forecast)


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecasts.forecast_revisions(Inputs(spark, tables_dir).raw_forecast)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return forecasts.forecast_accuracy(i.raw_forecast, i.raw_wait_times, i.parks)


def forecast_error_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return forecasts.forecast_error_by_horizon(i.raw_forecast, i.raw_wait_times, i.parks)


def lightning_lane_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rides.lightning_lane_availability(Inputs(spark, tables_dir).raw_wait_times)


def hourly_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.hourly_weather(Inputs(spark, tables_dir).raw_weather)


def waits_with_asof_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return weather.waits_with_asof_weather(i.raw_wait_times, i.raw_weather)


def _hourly_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    hourly = marts.hourly_operating_waits(i.stg_wait_times())
    return weather.hourly_waits_with_weather(hourly, weather.hourly_weather(i.raw_weather))


def wait_by_weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.wait_by_weather_condition(_hourly_joined(spark, tables_dir))


def rain_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.rain_effect(_hourly_joined(spark, tables_dir))


def wait_temperature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.wait_temperature_correlation(_hourly_joined(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return quality.duplicate_load_report({"raw_wait_times": i.raw_wait_times, "raw_forecast": i.raw_forecast,
                                          "raw_weather": i.raw_weather})


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return quality.data_quality_report(i.raw_wait_times, i.parks)


def ride_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    from waitline.operators import models
    i = Inputs(spark, tables_dir)
    return models.ride_profile_clusters(i.raw_wait_times, i.parks, k)


def wait_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    from waitline.operators import models
    i = Inputs(spark, tables_dir)
    return models.wait_predictor(i.raw_wait_times, i.raw_weather, i.parks)


def wait_distribution_sample(spark: SparkSession, tables_dir: str, per_park: int = 500) -> DataFrame:
    from waitline.operators import models
    i = Inputs(spark, tables_dir)
    return models.wait_distribution_sample(i.raw_wait_times, i.parks, per_park)
