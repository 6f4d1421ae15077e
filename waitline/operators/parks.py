"""Park-level history on the parks' own wall clocks, and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket, mean_half_up, wait_mean
from waitline.operators.sequences import with_previous
from waitline.sources.tables import bounded_broadcast, with_local_time


def _operating_wait():
    return F.when((F.col("status") == "OPERATING") & F.col("standby_wait").isNotNull(), F.col("standby_wait"))


def park_daily_kpis(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Per park and local day: rides seen, polls, operating mean and peak wait,
    and the share of polls that were operating. Unknown parks are dropped."""
    local = with_local_time(raw, parks)
    op = _operating_wait()
    return (local.groupBy("park_name", "local_date")
            .agg(F.count_distinct("ride_id").alias("rides_tracked"),
                 F.count(F.lit(1)).alias("polls"),
                 mean_half_up(F.sum(op.cast("long")), F.count(op)).alias("avg_wait_minutes"),
                 F.max(op).alias("peak_wait"),
                 (F.count_if(F.col("status") == "OPERATING") / F.count(F.lit(1))).alias("operating_share")))


def park_hour_of_day_profile(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Typical operating wait per park, local weekday and local hour."""
    local = with_local_time(raw, parks).where((F.col("status") == "OPERATING") & F.col("standby_wait").isNotNull())
    return (local.groupBy("park_name", "day_of_week", F.col("local_hour").cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("polls"), wait_mean().alias("avg_wait_minutes"),
                 F.max("standby_wait").alias("max_wait_minutes")))


def peak_hour_per_park_day(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """The local hour with the greatest mean operating wait per park and day
    (ties: earliest hour), found by a max over (mean, -hour), not a window."""
    local = with_local_time(raw, parks).where((F.col("status") == "OPERATING") & F.col("standby_wait").isNotNull())
    hourly = (local.groupBy("park_name", "local_date", "local_hour")
              .agg(wait_mean().alias("mean")))
    best = (hourly.groupBy("park_name", "local_date")
            .agg(F.max(F.struct(F.col("mean"), (-F.col("local_hour")).alias("neg_hour"))).alias("best")))
    return best.select("park_name", "local_date", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
                       F.col("best.mean").alias("peak_avg_wait"))


def crowd_index(daily_kpis: DataFrame) -> DataFrame:
    """Percentile of each park-day's mean wait among that park's days.

    The window runs over park-day aggregates (one row per park and day).
    """
    days = daily_kpis.where(F.col("avg_wait_minutes").isNotNull())
    w = Window.partitionBy("park_name").orderBy("avg_wait_minutes")
    n = F.count(F.lit(1)).over(Window.partitionBy("park_name"))
    r = F.rank().over(w)
    return days.select("park_name", "local_date", "avg_wait_minutes",
                       F.when(n <= 1, F.lit(0.0)).otherwise((r - 1) / (n - 1)).alias("crowd_index"))


def missing_poll_hours(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Directory parks x UTC hours in the table's span with no wait row.

    Rather than building the full parks x hours grid, each park's distinct
    polled hours are put in order (with a sentinel hour just outside each
    end of the span) and only the gaps between consecutive hours are
    expanded, so the work follows the rows and the missing hours, and the
    ordering is split by park and day. Every parks row gets its park's
    missing hours; a park never polled misses the whole span.
    """
    span = raw.agg(F.min(hour_bucket("collected_at")).alias("lo"), F.max(hour_bucket("collected_at")).alias("hi")).first()
    spark = raw.sparkSession
    if span["lo"] is None:
        return spark.createDataFrame([], "park_id string, park_name string, hour timestamp")
    one_hour = F.expr("INTERVAL 1 HOUR")
    lo, hi = F.lit(span["lo"]).cast("timestamp"), F.lit(span["hi"]).cast("timestamp")
    ids = bounded_broadcast(parks.select("park_id").distinct())
    seen = (raw.select("park_id", hour_bucket("collected_at").alias("hour"))
            .join(ids, "park_id", "left_semi").distinct())
    ends = ids.select("park_id", F.explode(F.array(lo - one_hour, hi + one_hour)).alias("hour"))
    ordered = with_previous(seen.unionByName(ends), "park_id", [F.col("hour")], ["hour"], ts="hour")
    gaps = ordered.where(F.col("hour") - F.col("prev_hour") > one_hour)
    missing = gaps.select(F.col("park_id").alias("_id"),
                          F.explode(F.sequence(F.col("prev_hour") + one_hour, F.col("hour") - one_hour,
                                               one_hour)).alias("hour"))
    dim = bounded_broadcast(parks.select("park_id", "park_name"))
    return (missing.join(dim, F.col("_id").eqNullSafe(F.col("park_id")), "inner")
            .select("park_id", "park_name", "hour"))


def approx_distinct_rides(raw: DataFrame, parks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct rides per park and UTC day (rsd 1%), exact row count."""
    dim = bounded_broadcast(parks.select("park_id", "park_name"))
    rows = raw.where(F.col("ride_id").isNotNull()).join(dim, "park_id", "left")
    return (rows.groupBy("park_name", "collected_date")
            .agg(F.approx_count_distinct("ride_id", rsd).alias("rides"), F.count(F.lit(1)).alias("rows")))
