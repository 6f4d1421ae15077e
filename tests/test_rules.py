"""Category rules on their boundaries."""

import pytest
from pyspark.sql import functions as F

from waitline.functions.columns import row_digest, temp_category, wait_category, weather_condition


@pytest.mark.parametrize("wait,label", [(None, "NO_DATA"), (-5, "SHORT"), (0, "SHORT"), (15, "SHORT"),
                                        (16, "MODERATE"), (30, "MODERATE"), (31, "LONG"), (60, "LONG"),
                                        (61, "VERY_LONG")])
def test_wait_category(spark, wait, label):
    df = spark.createDataFrame([(wait,)], "w int")
    assert df.select(wait_category("w")).first()[0] == label


@pytest.mark.parametrize("mm,code,label", [(0.1, 95, "RAINY"), (0.0, 95, "STORMY"), (None, 99, "STORMY"),
                                           (0.0, 94, "DRIZZLE"), (0.0, 61, "DRIZZLE"), (0.0, 60, "CLOUDY"),
                                           (0.0, 3, "CLOUDY"), (0.0, 2, "CLEAR"), (None, None, "CLEAR")])
def test_weather_condition(spark, mm, code, label):
    df = spark.createDataFrame([(mm, code)], "p double, c int")
    assert df.select(weather_condition("p", "c")).first()[0] == label


@pytest.mark.parametrize("t,label", [(95.0, "VERY_HOT"), (94.9, "HOT"), (85.0, "HOT"), (84.9, "WARM"),
                                     (75.0, "WARM"), (74.9, "MILD"), (65.0, "MILD"), (64.9, "COOL"),
                                     (None, "COOL")])
def test_temp_category(spark, t, label):
    df = spark.createDataFrame([(t,)], "t double")
    assert df.select(temp_category("t")).first()[0] == label


def test_plans_stay_jvm_side(spark, sf_small):
    from waitline.plans import dashboard, ingest
    for df in (dashboard.mart_wait_times_by_park(spark, sf_small), ingest.flatten_wait_times(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lookback_filter_is_pushed(spark, sf_small):
    from waitline.plans import dashboard
    plan = dashboard.mart_wait_times_by_park(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "collected_at" in plan


def _query_functions():
    import inspect
    from waitline.plans import analysis, dashboard, ingest
    skip = {"ride_profile_clusters", "wait_predictor",  # model fits run at build time; covered elsewhere
            "ingest_live_payloads", "ingest_weather_payloads", "rebuild_raw_from_landing"}  # write tables
    for module in (dashboard, analysis, ingest):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == module.__name__ and name not in skip and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                yield name, fn


def test_no_query_plan_evaluates_python(spark, sf_small):
    names = []
    for name, fn in _query_functions():
        plan = fn(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        names.append(name)
    assert len(names) > 40


def test_top_k_reports_sort_per_partition(spark, sf_small):
    from waitline.plans import dashboard
    for df in (dashboard.top_rides(spark, sf_small), dashboard.latest_conditions(spark, sf_small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["status_transitions", "ride_outage_episodes", "ride_name_history", "wait_spikes",
                                  "waits_with_asof_weather", "missing_poll_hours"])
def test_sequences_never_window_a_whole_key(spark, sf_small, name):
    import re
    from waitline.plans import analysis
    keyed = re.compile(r"\], \[([^\[\]]*)\], \[([^\[\]]*)\]\s*$")
    unkeyed = re.compile(r"\], \[([^\[\]]*)\]\s*$")  # no partition list is printed when there is none
    plan = getattr(analysis, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    lines = [line for line in plan.splitlines() if "Window [" in line]
    assert lines
    for line in lines:
        m = keyed.search(line)
        partition, order = (m.group(1), m.group(2)) if m else ("", unkeyed.search(line).group(1))
        # rows are windowed per (key, day); only the one-row-per-day summary is ordered per key
        assert "_seq_day" in partition or order.startswith("_seq_day"), (partition, order)


def test_row_digest_tells_missing_values_apart(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None), ("", None)], "x string, y string")
    assert sorted(r["count"] for r in rows.groupBy(*row_digest(["x", "y"])).count().collect()) == [1, 1, 1, 2]
