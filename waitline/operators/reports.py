"""Dashboard summaries over the marts: KPIs, ranking, pivot, top rides,
latest conditions, the temperature series and formatted metric labels.

Everything stays a DataFrame; the caller decides what to collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket, mean_half_up
from waitline.operators.marts import LOOKBACK_HOURS
from waitline.session import cut_lineage
from waitline.sources.tables import with_park_name

TOP_RIDES = 10


def _micro_mean(col: str) -> Column:
    """Unweighted mean of 6-place means, summed as integer micro-units.

    Summing integers makes the result independent of how the rows are
    partitioned; the division happens once.
    """
    micro = F.round(F.col(col) * F.lit(1_000_000)).cast("long")
    return F.sum(micro) / F.count(micro) / F.lit(1_000_000.0)


def overall_kpis(park_mart: DataFrame) -> DataFrame:
    """Park-hour rows, mean of hourly means, peak wait and distinct named parks.

    The unknown-park group counts in the first three figures but not in the
    park count. An empty mart gives 0, NULL, NULL, 0.
    """
    return park_mart.agg(
        F.count(F.lit(1)).alias("total_snapshots"),
        _micro_mean("avg_wait_minutes").alias("avg_wait_minutes"),
        F.max("max_wait_minutes").alias("peak_wait_minutes"),
        F.count_distinct("park_name").alias("parks_tracked"))


def dashboard_history(raw: DataFrame, parks: DataFrame, lookback_hours: int = LOOKBACK_HOURS) -> DataFrame:
    """The headline figures as every past hourly run has shown them, one row per run.

    The raw rows are read once and reduced to one row per park and hour. Each of
    those belongs to the runs of the following ``lookback_hours`` hours, so a sliding day costs
    no second pass. Runs without a reported wait give 0, NULL, NULL, 0.
    """
    hour = hour_bucket("collected_at").alias("hour")
    by_id = with_park_name(raw.groupBy(hour, "park_id").agg(F.sum("standby_wait").alias("total"), F.count("standby_wait").alias("waits"),
                                                            F.max("standby_wait").alias("peak")), parks)
    hours = cut_lineage(by_id.groupBy("hour", "park_name").agg(
        mean_half_up(F.sum("total"), F.sum("waits")).alias("avg_wait_minutes"), F.sum("waits").alias("waits"),
        F.max("peak").alias("max_wait_minutes")), "park-hours")
    step = F.expr("INTERVAL 1 HOUR")
    span = hours.agg((F.min("hour") + step).alias("first"), (F.max("hour") + step).alias("last")).where(F.col("first").isNotNull())
    runs = span.select(F.explode(F.sequence("first", "last", step)).alias("run_at"))
    seen = F.sequence(F.col("hour") + step, F.col("hour") + F.expr(f"INTERVAL {int(lookback_hours)} HOURS"), step)
    shown = hours.where(F.col("waits") > 0).withColumn("run_at", F.explode(seen))
    figures = shown.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("total_snapshots"), _micro_mean("avg_wait_minutes").alias("avg_wait_minutes"),
        F.max("max_wait_minutes").alias("peak_wait_minutes"), F.count_distinct("park_name").alias("parks_tracked"))
    return (runs.join(figures, "run_at", "left")
            .select("run_at", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) if c in ("total_snapshots", "parks_tracked") else c
                                for c in ("total_snapshots", "avg_wait_minutes", "peak_wait_minutes", "parks_tracked")]))


def park_ranking(park_mart: DataFrame) -> DataFrame:
    """Parks by the plain mean of their hourly means, highest first."""
    return (park_mart.where(F.col("park_name").isNotNull())
            .groupBy("park_name").agg(_micro_mean("avg_wait_minutes").alias("avg_wait_minutes"))
            .orderBy(F.desc_nulls_last("avg_wait_minutes"), F.asc("park_name")))


def hourly_park_pivot(park_mart: DataFrame, park_names: list[str]) -> DataFrame:
    """Hour x park matrix of the hourly mean wait, hours ascending.

    ``park_names`` fixes the columns (one per configured park, even without
    data), which keeps the schema stable and spares Spark a distinct pass.
    """
    return (park_mart.where(F.col("park_name").isNotNull())
            .groupBy("hour_collected").pivot("park_name", sorted(park_names))
            .agg(F.first("avg_wait_minutes"))
            .orderBy("hour_collected"))


def park_mart_order(mart: DataFrame) -> list[Column]:
    """Display order of the park and weather marts: hour descending, then park name."""
    hour = "hour_collected" if "hour_collected" in mart.columns else "wait_hour"
    return [F.desc(hour), F.asc_nulls_last("park_name")]


def ride_mart_order() -> list[Column]:
    """Display order of the ride mart: mean wait descending; ties by ride id, name and park."""
    return [F.desc_nulls_last("avg_wait_minutes"), F.asc_nulls_last("ride_id"),
            F.asc_nulls_last("ride_name"), F.asc_nulls_last("park_name")]


def ordered_park_mart(park_mart: DataFrame) -> DataFrame:
    return park_mart.orderBy(*park_mart_order(park_mart))


def ordered_ride_mart(ride_mart: DataFrame) -> DataFrame:
    return ride_mart.orderBy(*ride_mart_order())


def top_rides(ride_mart: DataFrame, k: int = TOP_RIDES) -> DataFrame:
    """The ``k`` rides with the highest mean wait, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task
    (``TakeOrderedAndProject``), never a global sort.
    """
    top = ordered_ride_mart(ride_mart).limit(k)
    order = [F.desc_nulls_last("avg_wait_minutes"), F.asc_nulls_last("ride_id"),
             F.asc_nulls_last("ride_name"), F.asc_nulls_last("park_name")]
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ride_name", "park_name", "avg_wait_minutes", "max_wait_minutes")


def latest_conditions(weather_mart: DataFrame) -> DataFrame:
    """Weather on the first row of the newest wait hour; no row for an empty mart."""
    order = [F.desc_nulls_last("wait_hour"), F.asc_nulls_last("park_name"), F.asc_nulls_last("temperature_f"),
             F.asc_nulls_last("humidity_pct"), F.asc_nulls_last("weather_condition"),
             F.asc_nulls_last("precipitation_mm")]
    return (weather_mart.where(F.col("wait_hour").isNotNull()).orderBy(*order).limit(1)
            .select("temperature_f", "humidity_pct", "weather_condition", "precipitation_mm"))


def park_temperature_series(weather_mart: DataFrame, park: str) -> DataFrame:
    """Hour, temperature and mean wait for one park, for charting; fan-out kept."""
    return (weather_mart.where(F.col("park_name") == F.lit(park))
            .where(F.col("wait_hour").isNotNull() & F.col("temperature_f").isNotNull()
                   & F.col("avg_wait_minutes").isNotNull())
            .select("wait_hour", "temperature_f", "avg_wait_minutes"))


def _whole(x: Column) -> Column:
    """Half-even to 0 places, as text without separators."""
    return F.bround(x, 0).cast("long").cast("string")


def _stack(df: DataFrame) -> DataFrame:
    names = df.columns
    pairs = ", ".join(f"'{n}', {n}" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (metric, value)")


def dashboard_metrics(park_mart: DataFrame, latest: DataFrame) -> DataFrame:
    """Headline figures as display labels, one row per metric.

    ``latest`` is ``latest_conditions`` (zero or one row); absent values give
    NULL labels. Rounding is half-even on the binary value. Both halves are
    global aggregates (exactly one row each), stacked into metric rows.
    """
    kpis = overall_kpis(park_mart).select(
        F.format_number("total_snapshots", 0).alias("total_snapshots"),
        F.concat(_whole(F.col("avg_wait_minutes")), F.lit(" min")).alias("avg_wait"),
        F.concat(_whole(F.col("peak_wait_minutes")), F.lit(" min")).alias("peak_wait"),
        F.col("parks_tracked").cast("string").alias("parks_tracked"))
    weather = latest.agg(
        F.concat(_whole(F.first("temperature_f")), F.lit("°F")).alias("temperature"),
        F.concat(F.first("humidity_pct").cast("string"), F.lit("%")).alias("humidity"),
        F.first("weather_condition").alias("conditions"),
        F.concat(F.format_number(F.first("precipitation_mm"), 1), F.lit("mm")).alias("precipitation"))
    return _stack(kpis).unionByName(_stack(weather))
