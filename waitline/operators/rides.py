"""Ride-level history: catalogue, names, outages, transitions, uptime,
daily summaries, rolling means, spikes, rankings and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.functions.columns import VERY_LONG_WAIT, hour_bucket, row_digest, wait_mean
from waitline.operators.marts import filter_operating, filter_reported_waits
from waitline.operators.sequences import BUSY, trailing_window, with_next, with_previous
from waitline.session import cut_lineage
from waitline.sources.tables import bounded_broadcast, with_local_time, with_park_name

# opening hours on the park's wall clock: from 09:00 (inclusive) to 22:00 (exclusive)
OPEN_FROM_HOUR = 9
OPEN_UNTIL_HOUR = 22


#: Polls of a ride are put in order hour by hour: a busy ride's day may be too much for one task.
BUCKET = "hour"
#: Days on which a ride's names alternate are rare, and one number stands for each.
MAX_MIXED_DAYS = 1_000_000


def _micros_desc(col: str):
    return -F.unix_micros(F.col(col))


def ride_catalog(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """One row per ride: latest name and park, first/last sighting, poll counts.

    Polls are first counted per ride, name and park, which needs only numbers
    for each. "Latest" is then a min over (-time, value): the newest row wins
    and the smallest value breaks ties.
    """
    rows = raw.where(F.col("ride_id").isNotNull())
    # a missing time comes first, as a NULL does in a min over structs
    newest = F.min(F.coalesce(_micros_desc("collected_at"), F.lit(-(2 ** 63)))).alias("t")
    seen = rows.groupBy("ride_id", "ride_name", "park_id").agg(
        newest, F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"), F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status") == "OPERATING").alias("operating_polls"))
    agg = seen.groupBy("ride_id").agg(
        F.min(F.when(F.col("ride_name").isNotNull(), F.struct("t", F.col("ride_name").alias("v")))).alias("latest_name"),
        F.min(F.struct("t", F.col("park_id").alias("v"))).alias("latest_park"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("polls").alias("polls"), F.sum("operating_polls").alias("operating_polls"),
        F.count_distinct("ride_name").alias("names"))
    flat = agg.select("ride_id", F.col("latest_name.v").alias("latest_name"), F.col("latest_park.v").alias("park_id"),
                      "first_seen", "last_seen", "polls", "operating_polls", "names")
    return with_park_name(flat, parks).select("ride_id", "latest_name", "park_id", "park_name", "first_seen",
                                              "last_seen", "polls", "operating_polls", "names")


def name_stretches(raw: DataFrame) -> DataFrame:
    """Stretches of a ride's polls under one name, with their ``first`` and ``last`` poll and their number.

    Stretches of a ride don't overlap. A ride's polls of one day under one name are
    added up before they are shuffled, which is a stretch unless another name was
    seen in between; only such days are taken apart again, moment by moment.
    """
    ride_day = F.xxhash64("ride_id", "_day")
    rows = (raw.where(F.col("ride_id").isNotNull() & F.col("ride_name").isNotNull())
            .select("ride_id", "ride_name", "collected_at", F.to_date("collected_at").alias("_day")))
    figures = [F.min("collected_at").alias("first"), F.max("collected_at").alias("last"), F.count(F.lit(1)).alias("polls")]
    days = cut_lineage(rows.groupBy("ride_id", "ride_name", "_day").agg(*figures).withColumn("_ride_day", ride_day), "name-days")
    before = F.lag("last").over(Window.partitionBy("_ride_day").orderBy("first"))
    mixed = days.select("_ride_day", (before >= F.col("first")).alias("_mixed")).where("_mixed").select("_ride_day").distinct()
    mixed = bounded_broadcast(mixed, MAX_MIXED_DAYS)
    moments = rows.withColumn("_ride_day", ride_day).join(mixed, "_ride_day", "left_semi").groupBy("ride_id", "ride_name", "collected_at").agg(*figures)
    columns = ["ride_id", "ride_name", "first", "last", "polls"]
    return cut_lineage(days.join(mixed, "_ride_day", "left_anti").select(*columns).unionByName(moments.select(*columns)), "name-stretches")


def ride_name_history(raw: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """Validity intervals of each ride's names (one row per run of equal names), for all rides or those in ``of``.

    A run starts where the name differs from the previous stretch's. Each run
    start then finds the next one (where its run ends) with the same
    day-split sequence, so a ride with many renames never lands on one task.
    A run's poll count comes from running counts.
    """
    rows = name_stretches(raw)
    if of is not None:
        rows = rows.join(of, "ride_id", "left_semi")
    seq = with_previous(rows, "ride_id", [F.col("first"), F.col("ride_name")], ["ride_name"], ts="first",
                        running=["polls"], bucket=BUCKET)
    totals = rows.groupBy("ride_id").agg(F.sum("polls").alias("_total"))
    starts = (seq.where(F.col("prev_ride_name").isNull() | (F.col("prev_ride_name") != F.col("ride_name")))
              .select("ride_id", "ride_name", "first", "seq_no", (F.col("run_polls") - F.col("polls")).alias("_before")))
    runs = (with_next(starts, "ride_id", [F.col("first"), F.col("seq_no")], ["first", "_before"], ts="first")
            .join(totals, "ride_id"))
    return runs.select("ride_id", "ride_name", F.col("first").alias("valid_from"),
                       F.col("next_first").alias("valid_to"),
                       F.col("next_first").isNull().alias("is_current"),
                       F.coalesce(F.col("next__before") - F.col("_before"),
                                  F.col("_total") - F.col("_before")).alias("polls"))


def ride_key(ride: str = "ride_id"):
    """A ride's id as 128 bits, which take less of a shuffle than its text."""
    return F.struct(*row_digest([ride])).alias("ride")


def down_runs(raw: DataFrame) -> DataFrame:
    """Runs of consecutive DOWN polls per ``ride_key``.

    A poll (ride, collected_at) is DOWN if any of its rows is; NULL-status
    polls break runs. One day-split sequence pass numbers the polls and
    counts DOWN polls so far: within a run both grow by one per poll, so
    ``seq_no - run_down`` names the run, and the poll that ends it (the
    first non-DOWN poll after a DOWN one) carries the same name minus one.
    A grouped aggregate over those rows then gives each episode, so no task
    ever holds a ride's whole history, however long or hot.
    """
    rows = raw.where(F.col("ride_id").isNotNull()).select(
        ride_key(), "collected_at", "park_id", F.coalesce(F.col("status") == "DOWN", F.lit(False)).cast("long").alias("down"))
    seq = with_previous(rows, "ride", [F.col("collected_at")], ["down"], running=["down"], bucket=BUSY,
                        moments={"down": F.max("down"), "park_id": F.min("park_id")})
    down = F.col("down") == 1
    run = F.col("seq_no") - F.col("run_down") - F.when(down, 0).otherwise(1)
    return (seq.where(down | (F.col("prev_down") == 1))
            .groupBy("ride", run.alias("_run"))
            .agg(F.min_by("park_id", F.when(down, F.col("collected_at"))).alias("park_id"),
                 F.min(F.when(down, F.col("collected_at"))).alias("started_at"),
                 F.min(F.when(~down, F.col("collected_at"))).alias("ended_at"),
                 F.count_if(down).alias("down_polls")))


def ride_outage_episodes(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Runs of consecutive DOWN polls per ride, with start, end and length."""
    ids = raw.where(F.col("ride_id").isNotNull()).select("ride_id").distinct().select("ride_id", ride_key())
    return with_park_name(down_runs(raw).join(ids, "ride"), parks).select("ride_id", "park_name", "started_at", "ended_at", "down_polls")


def status_transitions(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive polls, per park and pair.

    Exact repeats count once. NULL status is the value 'NULL' and sorts last
    among equal times; a transition belongs to the park of its later poll
    (equal polls ordered by park id, so the choice is deterministic).

    Repeated rows need no de-duplication shuffle: they tie on every sort key,
    so they sit next to each other with the same status and add no change.
    """
    rows = raw.where(F.col("ride_id").isNotNull()).select(
        "ride_id", "park_id", "collected_at", F.coalesce("status", F.lit("NULL")).alias("state"),
        F.col("status").isNull().alias("_null_status"))
    seq = with_previous(rows, "ride_id", [F.col("collected_at"), F.col("_null_status"), F.col("state"), F.col("park_id")],
                        ["state"], bucket=BUCKET)
    changes = seq.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state")))
    named = with_park_name(changes, parks)
    return (named.groupBy("park_name", F.col("prev_state").alias("from_status"), F.col("state").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.count_distinct("ride_id").alias("rides")))


def ride_uptime_daily(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Operating share of polls within local opening hours (09:00-22:00)."""
    local = with_local_time(raw.where(F.col("ride_id").isNotNull()), parks)
    # [09:00, 22:00) on the wall clock is exactly local hours 9 to 21
    open_rows = local.where((F.col("local_hour") >= OPEN_FROM_HOUR) & (F.col("local_hour") < OPEN_UNTIL_HOUR))
    return (open_rows.groupBy("ride_id", "local_date")
            .agg(F.count(F.lit(1)).alias("polls"),
                 F.count_if(F.col("status") == "OPERATING").alias("operating"),
                 F.count_if(F.col("status") == "DOWN").alias("down"))
            .withColumn("uptime", F.col("operating") / F.col("polls")))


def daily_ride_summary(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Per ride and local day: operating polls and their wait statistics."""
    local = with_local_time(filter_operating(filter_reported_waits(raw)).where(F.col("ride_id").isNotNull()), parks)
    return (local.groupBy("ride_id", "local_date")
            .agg(F.max("park_name").alias("park_name"), F.count(F.lit(1)).alias("polls"),
                 wait_mean().alias("avg_wait_minutes"), F.max("standby_wait").alias("max_wait_minutes"),
                 F.min("standby_wait").alias("min_wait_minutes"),
                 F.count_if(F.col("standby_wait") > VERY_LONG_WAIT).alias("very_long_polls")))


def ride_rank_within_park_daily(daily: DataFrame) -> DataFrame:
    """Dense rank of rides within park and local day by mean wait (highest = 1)."""
    rows = daily.where(F.col("park_name").isNotNull())
    w = Window.partitionBy("park_name", "local_date").orderBy(F.desc("avg_wait_minutes"))
    return rows.select("park_name", "local_date", "ride_id", "avg_wait_minutes",
                       F.dense_rank().over(w).cast("int").alias("rank"))


def ride_rolling_average(raw: DataFrame, hours: int = 24) -> DataFrame:
    """For every distinct operating poll, the ride's mean wait over (t - 24 h, t]."""
    # rows are told apart by a digest of the columns that aren't shown, and cleared of repeats once for both uses
    shown = ["ride_id", "collected_at", "standby_wait"]
    rows = cut_lineage(filter_operating(filter_reported_waits(raw)).where(F.col("ride_id").isNotNull())
                       .select(*shown, *row_digest([c for c in raw.columns if c not in shown])).distinct().select(*shown), "operating-polls")
    out = trailing_window(rows, "ride_id", "collected_at", hours * 3600, "standby_wait")
    return out.select("ride_id", "collected_at", "standby_wait", "rolling_avg", "rolling_polls")


def wait_spikes(raw: DataFrame, parks: DataFrame, jump: int = 30) -> DataFrame:
    """Operating polls whose wait rose by at least ``jump`` minutes since the
    ride's previous operating poll (exact repeats once; ties: smaller wait
    first, then park id with missing ids last, so a ride id reported by two
    parks at the same instant orders the same way on every run)."""
    # repeats are dropped on the four columns used (narrower shuffle than whole rows, same result)
    rows = (filter_operating(filter_reported_waits(raw)).where(F.col("ride_id").isNotNull())
            .select("ride_id", "park_id", "collected_at", "standby_wait").distinct())
    seq = with_previous(rows, "ride_id", [F.col("collected_at"), F.col("standby_wait"),
                                          F.col("park_id").isNull(), F.col("park_id")],
                        ["standby_wait", "collected_at"], bucket=BUCKET)
    spikes = seq.where((F.col("standby_wait") - F.col("prev_standby_wait")) >= jump)
    named = with_park_name(spikes, parks)
    minutes = F.floor((F.unix_micros("collected_at") - F.unix_micros("prev_collected_at")) / F.lit(60_000_000))
    return named.select("ride_id", "park_name", "collected_at", F.col("prev_standby_wait").alias("previous_wait"),
                        "standby_wait", minutes.cast("long").alias("minutes_since"))


def top_rides_per_park(stg: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rides with the highest mean operating wait in each park."""
    rows = filter_operating(filter_reported_waits(stg)).where(F.col("ride_id").isNotNull())
    per_ride = rows.groupBy("park_name", "ride_id").agg(wait_mean().alias("avg_wait_minutes"),
                                                         F.count(F.lit(1)).alias("polls"))
    w = Window.partitionBy("park_name").orderBy(F.desc("avg_wait_minutes"), F.asc("ride_id"))
    ranked = per_ride.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("park_name", "rank", "ride_id", "avg_wait_minutes", "polls")


def wait_anomalies(raw: DataFrame, parks: DataFrame, min_polls: int = 10, threshold: float = 3.0) -> DataFrame:
    """Operating polls more than ``threshold`` sample deviations from the
    ride's mean for that local hour. Statistics are a grouped aggregate
    (rides x 24 rows) joined back to the polls."""
    rows = with_local_time(filter_operating(filter_reported_waits(raw)).where(F.col("ride_id").isNotNull()), parks)
    stats = (rows.groupBy("ride_id", "local_hour")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("standby_wait").alias("expected"),
                  F.stddev_samp("standby_wait").alias("_sd"))
             .where((F.col("_n") >= min_polls) & (F.col("_sd") > 0)))
    joined = rows.join(bounded_broadcast(stats), on=["ride_id", "local_hour"], how="inner")
    z = (F.col("standby_wait") - F.col("expected")) / F.col("_sd")
    return (joined.where(F.abs(F.col("standby_wait") - F.col("expected")) > threshold * F.col("_sd"))
            .select("ride_id", "collected_at", "standby_wait", "expected", z.alias("z")))


def approx_wait_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each ride's operating waits
    (rank error at most polls / accuracy), with the exact poll count."""
    rows = filter_operating(filter_reported_waits(raw)).where(F.col("ride_id").isNotNull())
    q = F.percentile_approx("standby_wait", [0.5, 0.9], accuracy)
    return (rows.groupBy("ride_id").agg(F.count(F.lit(1)).alias("polls"), q.alias("_q"))
            .select("ride_id", "polls", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def lightning_lane_availability(raw: DataFrame) -> DataFrame:
    """Share of polls in each paid-lane state per ride and UTC hour, with the
    mean minutes from poll to return time.

    States per ride-hour are few, so the share's denominator is a window
    over the already aggregated (ride, hour, state) rows.
    """
    rows = raw.where(F.col("lightning_lane_state").isNotNull() & F.col("ride_id").isNotNull())
    lead = (F.unix_micros("lightning_lane_return_start") - F.unix_micros("collected_at")) / F.lit(60_000_000.0)
    per_state = (rows.groupBy("ride_id", hour_bucket("collected_at").alias("hour"),
                              F.col("lightning_lane_state").alias("state"))
                 .agg(F.count(F.lit(1)).alias("polls"), F.avg(lead).alias("mean_lead_minutes")))
    total = F.sum("polls").over(Window.partitionBy("ride_id", "hour"))
    return per_state.select("ride_id", "hour", "state", "polls", (F.col("polls") / total).alias("share"),
                            "mean_lead_minutes")


HISTORY_COLUMNS = ["ride_id", "ride_name", "valid_from", "valid_to", "is_current", "polls"]


def merge_name_history(history: DataFrame, raw: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bring a stored name history up to date with newly loaded polls.

    Rides without new polls keep their rows. Those with some are rebuilt from
    all their polls in ``raw``, which includes the new ones, so a poll that
    arrives late splits or extends the run it falls into.
    """
    touched = new_rows.where(F.col("ride_id").isNotNull()).select("ride_id").distinct()
    rebuilt = ride_name_history(raw, touched)
    kept = history.join(touched, "ride_id", "left_anti")
    return kept.select(*HISTORY_COLUMNS).unionByName(rebuilt.select(*HISTORY_COLUMNS))
