"""Fixed schemas for landed envelopes and the raw tables.

Nothing is inferred: envelopes are read with these schemas and the raw
tables are written with exactly these column lists, all nullable.
"""

from pyspark.sql import types as T

LIVE_ENVELOPE = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("park_id", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WEATHER_ENVELOPE = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PARKS = T.StructType([
    T.StructField("park_id", T.StringType()),
    T.StructField("park_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
])

RAW_WAIT_TIMES = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("ride_name", T.StringType()),
    T.StructField("park_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("standby_wait", T.IntegerType()),
    T.StructField("lightning_lane_state", T.StringType()),
    T.StructField("lightning_lane_return_start", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("collected_date", T.DateType()),
])

RAW_FORECAST = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("ride_name", T.StringType()),
    T.StructField("park_id", T.StringType()),
    T.StructField("forecasted_time", T.TimestampType()),
    T.StructField("wait_time", T.IntegerType()),
    T.StructField("percentage", T.IntegerType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("forecasted_local", T.TimestampNTZType()),
    T.StructField("collected_date", T.DateType()),
])

RAW_WEATHER = T.StructType([
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("temperature_f", T.DoubleType()),
    T.StructField("humidity_pct", T.IntegerType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("wind_speed_kmh", T.DoubleType()),
    T.StructField("collected_date", T.DateType()),
])

RAW_SCHEMAS = {
    "raw_wait_times": RAW_WAIT_TIMES,
    "raw_forecast": RAW_FORECAST,
    "raw_weather": RAW_WEATHER,
}

WAIT_COLUMNS = [f.name for f in RAW_WAIT_TIMES.fields]
FORECAST_COLUMNS = [f.name for f in RAW_FORECAST.fields]
WEATHER_COLUMNS = [f.name for f in RAW_WEATHER.fields]
