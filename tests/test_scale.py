"""Plans and limits that keep memory and shuffles small on large tables."""

import pytest
from pyspark.sql import functions as F

from waitline.llm import line_dedup
from waitline.operators import forecasts, quality, rides
from waitline.plans import jobs
from waitline.schemas import PARKS, RAW_FORECAST, RAW_WAIT_TIMES
from waitline.sources import storage


@pytest.fixture()
def polls(spark, scratch):
    rows = spark.range(240).select(
        F.concat(F.lit("ride "), F.col("id") % 3).alias("ride_id"), F.lit("A").alias("ride_name"), F.lit("p").alias("park_id"), F.lit("OPERATING").alias("status"),
        (F.col("id") % 50).cast("int").alias("standby_wait"), F.lit(None).cast("string").alias("lightning_lane_state"),
        F.lit(None).cast("timestamp").alias("lightning_lane_return_start"), F.timestamp_seconds(F.col("id") * 7200).alias("collected_at"))
    rows.withColumn("collected_date", F.to_date("collected_at")).write.parquet(f"{scratch}/polls")
    return spark.read.schema(RAW_WAIT_TIMES).parquet(f"{scratch}/polls")


@pytest.fixture()
def parks(spark):
    return spark.createDataFrame([("p", "Park", "UTC")], PARKS)


def first_step(df, kind):
    """The line of the plan for the ``kind`` of step that comes first in the work."""
    return [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if kind in line][-1]


def test_catalogue_sums_polls_up_without_sorting_them(polls, parks):
    assert "HashAggregate" in first_step(rides.ride_catalog(polls, parks), "Aggregate(")


def test_latest_status_sorts_only_the_newest_polls(polls):
    plan = jobs.latest_per_ride(polls)._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" in plan and "LeftSemi" in plan[plan.rindex("SortAggregate"):]


def test_repeats_are_grouped_without_their_text(polls):
    keys = first_step(quality.repeat_groups(polls), "Aggregate(").partition("functions=")[0]
    assert "collected_date" in keys and "ride_name" not in keys


def test_more_dates_than_open_files_are_written_whole(polls, spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "OPEN_FILES", 3)
    storage.write_partitioned(polls.coalesce(1), f"{scratch}/dates", "collected_date")
    written = spark.read.parquet(f"{scratch}/dates").select(*polls.columns)
    assert written.count() == 240 and written.exceptAll(polls).count() == 0
    assert spark.conf.get(storage.OPEN_FILES_CONF, "0") == "0"


def test_names_are_added_up_by_day_before_they_are_put_in_order(polls):
    assert rides.name_stretches(polls).count() == 3 * 20


def test_outages_shuffle_polls_by_day_only(polls):
    plan = rides.down_runs(polls)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "collected_at" in line]


def test_wait_features_copy_no_rows(spark, polls, parks):
    made = spark.createDataFrame([], RAW_FORECAST)
    weather = spark.createDataFrame([], "weather_hour timestamp, temperature_f double, precipitation_mm double")
    assert "Generate" not in forecasts.wait_features(polls, made, weather, parks)._jdf.queryExecution().executedPlan().toString()


def test_tokens_of_lines_are_shuffled_without_other_columns(spark, monkeypatch):
    plans, write = {}, line_dedup.cut_lineage

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)
    monkeypatch.setattr(line_dedup, "cut_lineage", noted)
    docs = spark.createDataFrame([(1, "one two three four five six seven eight"), (2, "one two three four five six seven eight nine")], "doc_id long, text string")
    assert [r.doc for r in line_dedup.repeated_lines(docs).collect() if r.removed] == [2]
    made = [line for line in plans["line-postings"].splitlines() if "Generate explode(tokens" in line]
    assert made and not any("at#" in line for line in made)


def test_long_lines_with_a_common_phrase_are_not_compared(spark, monkeypatch):
    tables, write = {}, line_dedup.cut_lineage

    def noted(df, name):
        tables[name] = write(df, name)
        return tables[name]
    monkeypatch.setattr(line_dedup, "cut_lineage", noted)
    phrase = " ".join(f"common{k}" for k in range(16))
    docs = spark.createDataFrame([(i, " ".join(f"own{i}x{k}" for k in range(184)) + " " + phrase) for i in range(20)], "doc_id long, text string")
    assert not [r for r in line_dedup.repeated_lines(docs).collect() if r.removed]
    assert tables["close-lines"].count() == 0


def test_similar_lines_of_any_length_are_found(spark):
    def line(name, shingles):
        return " ".join(f"{name}{k}" for k in range(shingles + 4))
    rows = []
    for n in (1, 4, 30, 60, 100, 240, 900):
        least = -(-n * 75 // 100)
        rows += [(n, line(f"a{n}x", n) + "\n" + line(f"b{n}x", n)), (1000 + n, line(f"a{n}x", least) + "\n" + line(f"b{n}x", least - 1))]
    got = {r.doc: r.removed for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.removed}
    assert got == {1000 + n: [0] for n in (1, 4, 30, 60, 100, 240, 900)}
