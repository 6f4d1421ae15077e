"""The building blocks of the pipeline as queries over a tables folder.

Each applies one operator (a scan, filter, rule, join or aggregate) to the
given tables, so it can be inspected and timed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket
from waitline.operators import ingest, marts, reports, staging
from waitline.plans import dashboard
from waitline.plans.inputs import Inputs, end_of_latest_day
from waitline.sources.warehouse import commit, read_raw, write_load
from waitline.schemas import FORECAST_COLUMNS, RAW_SCHEMAS, WAIT_COLUMNS, WEATHER_COLUMNS
from waitline.session import work_dir
from waitline.sources import landing, storage
from waitline.sources.tables import table_path


def scan_live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed live envelopes read with the fixed schema, with the parsed
    document's entity count (NULL when it is not JSON or lacks liveData)."""
    env = ingest.parse_documents(landing.read_live(spark, table_path(tables_dir, "live_payloads")))
    entities = F.try_variant_get(F.col("doc"), "$.liveData", "array<variant>")
    return env.select("payload_id", "park_id", "collected_at", "landed_at", F.size(entities).alias("entities"))


def scan_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = ingest.parse_documents(landing.read_weather(spark, table_path(tables_dir, "weather_payloads")))
    current = F.try_variant_get(F.col("doc"), "$.current", "map<string,variant>")
    return env.select("payload_id", "collected_at", "landed_at", F.size(current).alias("current_fields"))


def scan_table(spark: SparkSession, tables_dir: str, name: str = "raw_wait_times") -> DataFrame:
    return Inputs(spark, tables_dir).table(name)


def _append(spark: SparkSession, rows: DataFrame, name: str, warehouse: str | None) -> DataFrame:
    warehouse = warehouse or work_dir(spark, f"append-{name}")
    commit(spark, warehouse, {name: write_load(rows, warehouse, name)})
    return read_raw(spark, warehouse, name)


def append_wait_times(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the wait rows of every valid landed document; return the table."""
    rows = ingest.wait_rows(Inputs(spark, tables_dir).live_payloads).select(*WAIT_COLUMNS)
    return _append(spark, rows, "raw_wait_times", warehouse)


def append_forecast(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    rows = ingest.forecast_rows(Inputs(spark, tables_dir).live_payloads).select(*FORECAST_COLUMNS)
    return _append(spark, rows, "raw_forecast", warehouse)


def append_weather(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    rows = ingest.weather_rows(Inputs(spark, tables_dir).weather_payloads).select(*WEATHER_COLUMNS)
    return _append(spark, rows, "raw_weather", warehouse)


def register_staging_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the three staging views and report each view's row count via SQL."""
    i = Inputs(spark, tables_dir)
    i.stg_wait_times().createOrReplaceTempView("stg_wait_times")
    staging.stg_forecast(i.raw_forecast, i.parks).createOrReplaceTempView("stg_forecast")
    i.stg_weather().createOrReplaceTempView("stg_weather")
    return spark.sql("SELECT 'stg_wait_times' AS view_name, count(*) AS rows FROM stg_wait_times "
                     "UNION ALL SELECT 'stg_forecast', count(*) FROM stg_forecast "
                     "UNION ALL SELECT 'stg_weather', count(*) FROM stg_weather")


def filter_attractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.live_entities(Inputs(spark, tables_dir).live_payloads).where(F.col("entity_type") == "ATTRACTION")


def park_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every park id seen in the wait table with its directory name (NULL if unknown)."""
    i = Inputs(spark, tables_dir)
    return i.stg_wait_times().groupBy("park_id", "park_name").agg(F.count(F.lit(1)).alias("rows"))


def wait_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).stg_wait_times().select("ride_id", "collected_at", "standby_wait",
                                                             "wait_category")


def weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).stg_weather().select("collected_at", "precipitation_mm", "weather_code",
                                                          "weather_condition")


def temp_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).stg_weather().select("collected_at", "temperature_f", "temp_category")


def hour_bucket_of_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).raw_wait_times.select("collected_at", hour_bucket("collected_at").alias("hour"))


def forecast_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.stg_forecast(spark, tables_dir).select("ride_id", "forecasted_time", "day_of_week",
                                                            "hour_of_day")


def filter_reported_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.filter_reported_waits(Inputs(spark, tables_dir).raw_wait_times)


def filter_operating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.filter_operating(Inputs(spark, tables_dir).raw_wait_times)


def filter_lookback(spark: SparkSession, tables_dir: str, as_of=None, lookback_hours: int = 24) -> DataFrame:
    i = Inputs(spark, tables_dir)
    raw = i.raw_wait_times
    return marts.filter_lookback(raw, as_of if as_of is not None else end_of_latest_day(raw), lookback_hours)


def wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max, min and row count of reported waits per park."""
    return marts.wait_stats(marts.filter_reported_waits(Inputs(spark, tables_dir).stg_wait_times()), ["park_name"])


def distinct_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = marts.filter_reported_waits(Inputs(spark, tables_dir).stg_wait_times())
    return (stg.groupBy("park_name", hour_bucket("collected_at").alias("hour"))
            .agg(F.count_distinct("ride_id").alias("rides")))


def conditional_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = marts.filter_reported_waits(Inputs(spark, tables_dir).stg_wait_times())
    return (stg.groupBy("park_name", hour_bucket("collected_at").alias("hour"))
            .agg(F.count_if(F.col("status") == "OPERATING").alias("operating_rows"),
                 F.count_if(F.col("status") == "CLOSED").alias("closed_rows"),
                 F.count_if(F.col("wait_category") == "VERY_LONG").alias("very_long_rows")))


def ordered_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The park mart in display order: hour descending, then park name."""
    return reports.ordered_park_mart(dashboard.mart_wait_times_by_park(spark, tables_dir))


def ordered_ride_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride mart in display order: longest mean wait first."""
    return reports.ordered_ride_mart(dashboard.mart_wait_times_by_ride(spark, tables_dir))


def ordered_weather_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather mart in display order: hour descending, then park name."""
    return reports.ordered_park_mart(dashboard.mart_weather_vs_wait_times(spark, tables_dir))
