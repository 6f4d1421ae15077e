"""Loading the raw tables and deriving the run parameters from them."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.operators import staging
from waitline.session import use_utc
from waitline.sources.tables import read_parks, read_table


class Inputs:
    """Lazy handles on the tables of one folder (nothing is read until used).

    Each table is listed once per instance; the handles are immutable
    DataFrames, so every use builds on the same scan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def parks(self) -> DataFrame:
        return read_parks(self.spark, self.tables_dir)

    @cached_property
    def raw_wait_times(self) -> DataFrame:
        return self.table("raw_wait_times")

    @cached_property
    def raw_forecast(self) -> DataFrame:
        return self.table("raw_forecast")

    @cached_property
    def raw_weather(self) -> DataFrame:
        return self.table("raw_weather")

    @cached_property
    def live_payloads(self) -> DataFrame:
        return self.table("live_payloads")

    @cached_property
    def weather_payloads(self) -> DataFrame:
        return self.table("weather_payloads")

    def stg_wait_times(self) -> DataFrame:
        return staging.stg_wait_times(self.raw_wait_times, self.parks)

    def stg_weather(self) -> DataFrame:
        return staging.stg_weather(self.raw_weather)


def end_of_latest_day(raw: DataFrame) -> dt.datetime | None:
    """Midnight UTC after the newest ``collected_date``: the replay cut-off.

    The aggregate reads only the date column (partition values when the
    table is date-partitioned).
    """
    day = raw.agg(F.max("collected_date")).first()[0]
    if day is None:
        return None
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
