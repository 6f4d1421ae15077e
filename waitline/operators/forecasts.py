"""Forecast history: latest forecasts, revisions, and accuracy against the
waits actually posted in the forecast hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.columns import hour_bucket, wait_mean
from waitline.operators.marts import filter_operating, filter_reported_waits
from waitline.session import cut_lineage
from waitline.sources.tables import bounded_broadcast, with_local_time, with_park_name

HOUR_US = 3_600_000_000
#: How many different waits an int can hold.
WAITS = 2 ** 32


def latest_forecast_per_hour(raw_forecast: DataFrame) -> DataFrame:
    """The newest forecast per ride and forecast time (ties: larger wait, then
    larger percentage, NULLs lowest), via one max over a struct."""
    rows = raw_forecast.where(F.col("ride_id").isNotNull() & F.col("forecasted_time").isNotNull())
    best = (rows.groupBy("ride_id", "forecasted_time")
            .agg(F.max(F.struct("collected_at", "wait_time", "percentage", "forecasted_local")).alias("b")))
    return best.select("ride_id", "forecasted_time", "b.forecasted_local", "b.wait_time", "b.percentage",
                       "b.collected_at")


def forecast_revisions(raw_forecast: DataFrame) -> DataFrame:
    """How each ride's forecast for one hour changed from poll to poll.

    Rows are first reduced to one version per poll (larger wait wins), so
    the per-(ride, hour) window holds one row per poll that forecast it.
    """
    rows = raw_forecast.where(F.col("ride_id").isNotNull() & F.col("forecasted_time").isNotNull()).distinct()
    versions = (rows.groupBy("ride_id", "forecasted_time", "collected_at")
                .agg(F.max("wait_time").alias("wait_time")))
    w = Window.partitionBy("ride_id", "forecasted_time").orderBy("collected_at")
    prev = F.lag("wait_time").over(w)
    first = F.row_number().over(w) == 1
    flagged = versions.withColumn("_changed", F.when(first, F.lit(0))
                                  .when(F.col("wait_time").eqNullSafe(prev), F.lit(0)).otherwise(F.lit(1)))
    return (flagged.groupBy("ride_id", "forecasted_time")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("wait_time", "collected_at").alias("first_wait"),
                 F.max_by("wait_time", "collected_at").alias("last_wait"),
                 F.sum("_changed").cast("long").alias("changes")))


def hourly_actuals(raw_wait_times: DataFrame) -> DataFrame:
    """Mean operating wait (half-up, 6 places) per ride and UTC hour."""
    rows = filter_operating(filter_reported_waits(raw_wait_times)).where(F.col("ride_id").isNotNull())
    return (rows.groupBy("ride_id", hour_bucket("collected_at").alias("forecast_hour"))
            .agg(wait_mean().alias("actual_wait")))


def _usable_forecasts(raw_forecast: DataFrame) -> DataFrame:
    return (raw_forecast.where(F.col("ride_id").isNotNull() & F.col("forecasted_time").isNotNull()
                               & F.col("wait_time").isNotNull())
            .withColumn("forecast_hour", hour_bucket("forecasted_time")))


def _lead_hours(hour_col: str, made_col: str):
    diff = F.unix_micros(F.col(hour_col)) - F.unix_micros(F.col(made_col))
    return F.floor(diff / F.lit(HOUR_US)).cast("int")


def last_forecast_before_hour(raw_forecast: DataFrame) -> DataFrame:
    """Per ride and hour, ``b``: the newest usable forecast made before that hour."""
    f = _usable_forecasts(raw_forecast).where(F.col("collected_at") < F.col("forecast_hour"))
    # ties: the larger wait, then the smaller park id
    newest = f.groupBy("ride_id", "forecast_hour", "park_id").agg(F.max(F.struct("collected_at", "wait_time")).alias("n"))
    best = F.struct((-F.unix_micros("n.collected_at")).alias("age"), (-F.col("n.wait_time")).alias("less"), "park_id")
    return newest.groupBy("ride_id", "forecast_hour").agg(F.min(best).alias("b"))


def forecast_skill(raw_forecast: DataFrame, raw_wait_times: DataFrame, parks: DataFrame) -> DataFrame:
    """Per park, the error of the supplied forecasts beside that of last week's waits.

    Only ride-hours with a forecast, an actual wait and one exactly 168 hours
    earlier count, each with equal weight. ``skill`` is 1 less the ratio of the
    mean absolute errors: above 0 the forecasts are the better ones.
    """
    rows = filter_operating(filter_reported_waits(raw_wait_times)).where(F.col("ride_id").isNotNull())
    actual = rows.groupBy("ride_id", hour_bucket("collected_at").alias("forecast_hour")).agg(F.avg("standby_wait").alias("wait"))
    week_ago = actual.select("ride_id", (F.col("forecast_hour") + F.expr("INTERVAL 168 HOURS")).alias("forecast_hour"),
                             F.col("wait").alias("week_ago"))
    joined = (last_forecast_before_hour(raw_forecast).join(actual, ["ride_id", "forecast_hour"]).join(week_ago, ["ride_id", "forecast_hour"])
              .select(F.col("b.park_id").alias("park_id"), F.abs(-F.col("b.less") - F.col("wait")).alias("off"),
                      F.abs(F.col("week_ago") - F.col("wait")).alias("week_off")))
    named = with_park_name(joined.groupBy("park_id").agg(F.count(F.lit(1)).alias("n"), F.sum("off").alias("off"), F.sum("week_off").alias("week_off")), parks)
    out = named.groupBy("park_name").agg(F.sum("n").alias("ride_hours"), (F.sum("off") / F.sum("n")).alias("forecast_mae"),
                                         (F.sum("week_off") / F.sum("n")).alias("last_week_mae"))
    return out.withColumn("skill", F.when(F.col("last_week_mae") != 0, 1 - F.try_divide("forecast_mae", "last_week_mae")))


def correct_forecasts(raw_forecast: DataFrame, raw_wait_times: DataFrame, split) -> DataFrame:
    """Forecasts for ``split`` and later, drawn towards each ride's usual wait as far as that would have helped before.

    The usual wait is the median of the hourly means at the same UTC hour, weekdays and
    weekends apart: outages and rushes move it little. How far to go towards it is
    learned from the errors of forecasts for hours before ``split``; no later wait is
    used. A forecast for an hour at which its ride has no usual wait stays as it is.
    """
    slot = [F.hour("forecast_hour").alias("hour_of_day"), (F.weekday("forecast_hour") >= 5).alias("weekend")]
    past = hourly_actuals(raw_wait_times.where(F.col("collected_at") < F.lit(split)))
    # each slot keeps the hours behind its median, so the waits are gathered once for both
    usual = cut_lineage(past.groupBy("ride_id", *slot).agg(F.median("actual_wait").alias("usual"), F.collect_list(F.struct("forecast_hour", "actual_wait")).alias("hours")),
                        "usual-hours")
    forecasts = _usable_forecasts(raw_forecast)
    early = (forecasts.where(F.col("forecasted_time") < F.lit(split)).select("ride_id", "forecast_hour", "wait_time")
             .join(usual.select("ride_id", "usual", F.inline("hours")), ["ride_id", "forecast_hour"]))
    gap = F.col("usual") - F.col("wait_time")
    off = [F.struct(F.round(F.sum(F.abs(F.col("wait_time") + gap * (k / 10) - F.col("actual_wait"))), 3).alias("off"),
                    F.lit(k / 10).alias("share")) for k in range(11)]
    learned = early.agg(F.array_min(F.array(*off))["share"].alias("share")).first()["share"] or 0.0
    return (forecasts.where(F.col("forecasted_time") >= F.lit(split))
            .select("ride_id", "forecasted_time", "collected_at", "wait_time", *slot)
            .join(usual.drop("hours"), ["ride_id", "hour_of_day", "weekend"], "left")
            .select("ride_id", "forecasted_time", "collected_at", "wait_time",
                    (F.col("wait_time") + F.coalesce(gap, F.lit(0.0)) * learned).alias("corrected_wait")))


def forecast_accuracy(raw_forecast: DataFrame, raw_wait_times: DataFrame, parks: DataFrame) -> DataFrame:
    """Last forecast made before each hour versus the hour's actual mean wait."""
    f = _usable_forecasts(raw_forecast).where(F.col("collected_at") < F.col("forecast_hour"))
    last = (f.groupBy("ride_id", "forecast_hour")
            .agg(F.max(F.struct("collected_at", "wait_time", "park_id")).alias("b")))
    joined = last.join(hourly_actuals(raw_wait_times), on=["ride_id", "forecast_hour"], how="inner")
    named = with_park_name(joined.select("ride_id", "forecast_hour", "actual_wait",
                                         F.col("b.collected_at").alias("made_at"),
                                         F.col("b.wait_time").alias("forecast_wait"),
                                         F.col("b.park_id").alias("park_id")), parks)
    return named.select("ride_id", "park_name", "forecast_hour", "forecast_wait", "actual_wait",
                        (F.col("forecast_wait") - F.col("actual_wait")).alias("error"),
                        _lead_hours("forecast_hour", "made_at").alias("lead_hours"))


def forecast_error_by_horizon(raw_forecast: DataFrame, raw_wait_times: DataFrame, parks: DataFrame) -> DataFrame:
    """Bias and mean absolute error per park and whole-hour lead time.

    Forecast rows are pre-aggregated per (ride, park, hour, lead, wait) before
    the join with the hourly actuals, so repeated polls of a hot ride cross
    the shuffle as one weighted row.
    """
    f = _usable_forecasts(raw_forecast).withColumn("lead_hours", _lead_hours("forecast_hour", "collected_at"))
    grouped = (f.groupBy("ride_id", "park_id", "forecast_hour", "lead_hours", "wait_time")
               .agg(F.count(F.lit(1)).alias("n")))
    joined = grouped.join(hourly_actuals(raw_wait_times), on=["ride_id", "forecast_hour"], how="inner")
    diff = F.col("wait_time") - F.col("actual_wait")
    named = with_park_name(joined, parks)
    return (named.groupBy("park_name", "lead_hours")
            .agg(F.sum("n").alias("forecasts"), (F.sum(diff * F.col("n")) / F.sum("n")).alias("bias"),
                 (F.sum(F.abs(diff) * F.col("n")) / F.sum("n")).alias("mae"))
            .select("park_name", "lead_hours", F.col("forecasts").cast("long"), "bias", "mae"))


def wait_features(raw_wait_times: DataFrame, raw_forecast: DataFrame, hourly_weather: DataFrame, parks: DataFrame) -> DataFrame:
    """The training table of wait models: each ride-hour's mean wait beside what was known before that hour.

    That is the ride's waits an hour, a day and a week earlier, the last forecast
    made before the hour, and the weather of the previous hour. Waits and forecasts
    are brought down to one row per hour first. Then one shuffle by ride puts both
    beside each other, as a ride has few hours however often it is polled.
    """
    rows = filter_operating(filter_reported_waits(raw_wait_times)).where(F.col("ride_id").isNotNull())
    listed = rows.join(bounded_broadcast(parks.select("park_id")), "park_id", "left_semi")
    actual = listed.groupBy("ride_id", "park_id", hour_bucket("collected_at").alias("hour")).agg(F.avg("standby_wait").alias("actual_wait"))
    made = _usable_forecasts(raw_forecast).where(F.col("collected_at") < F.col("forecast_hour"))
    # time and wait as one number: the largest is the newest forecast, and of those the one with the larger wait
    newest = F.max(F.unix_micros("collected_at").cast("decimal(20,0)") * WAITS + F.col("wait_time") + WAITS // 2).alias("made")
    forecast = (made.groupBy("ride_id", F.col("forecast_hour").alias("hour")).agg(newest)
                .select("ride_id", "hour", (F.pmod("made", F.lit(WAITS)) - WAITS // 2).cast("int").alias("forecast_wait")))
    both = actual.unionByName(forecast, allowMissingColumns=True).repartition("ride_id")
    in_hour = Window.partitionBy("ride_id", "hour")
    number = F.unix_seconds("hour") / 3600
    of_ride = Window.partitionBy("ride_id", "park_id").orderBy(number.cast("long"))
    lags = {"hour_ago_wait": 1, "day_ago_wait": 24, "week_ago_wait": 168}
    waits = (both.withColumn("forecast_wait", F.max("forecast_wait").over(in_hour)).where(F.col("actual_wait").isNotNull())
             .withColumns({name: F.max("actual_wait").over(of_ride.rangeBetween(-h, -h)) for name, h in lags.items()}))
    weather = hourly_weather.select((F.col("weather_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), "temperature_f", "precipitation_mm")
    return (with_local_time(waits.join(bounded_broadcast(weather), "hour", "left"), parks, "hour")
            .select("ride_id", "park_id", "hour", "actual_wait", *lags, "forecast_wait", "temperature_f", "precipitation_mm", "day_of_week", "local_hour"))
