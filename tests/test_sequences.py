"""Day-partitioned sequence helpers against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F


def rows():
    random.seed(5)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    out = []
    for k in ["a", "b", "c"]:
        t = base
        for _ in range(120):
            t = t + dt.timedelta(minutes=random.choice([1, 7, 45, 300, 900, 1500]))
            out.append((k, t, random.randint(0, 120)))
    out.append(("a", out[5][1], 999))  # equal time, larger value
    return out


def test_name_history_merge_matches_full_rebuild(spark, sf_small, scratch):
    import os
    from waitline.operators.rides import ride_name_history
    from waitline.plans import jobs
    raw = spark.read.parquet(os.path.join(sf_small, "raw_wait_times.parquet"))
    early = raw.where(F.col("collected_date") < "2026-03-25")
    later = raw.where(F.col("collected_date") >= "2026-03-25")
    jobs.merge_ride_name_history(spark, f"{scratch}/h", early, early)
    merged = jobs.merge_ride_name_history(spark, f"{scratch}/h", raw, later)
    full = ride_name_history(raw)
    def key(r):
        return (r.ride_id, r.valid_from, r.ride_name)
    assert sorted(merged.collect(), key=key) == sorted(full.collect(), key=key)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_updated_name_history_matches_reference_sql(spark, data_dir, tables):
    import os
    from tests.compare import duck, duck_rows, spark_rows
    from waitline.plans import jobs, sql
    tables_dir = os.path.join(data_dir, tables)
    assert spark_rows(jobs.update_ride_name_history(spark, tables_dir)) == duck_rows(duck(tables_dir), sql.load("ride_name_history"))


def test_name_history_merge_with_late_repeats(spark, sf_small, scratch):
    import os
    import pyarrow.parquet as pq
    from waitline.operators.rides import ride_name_history
    from waitline.plans import jobs
    path = os.path.join(sf_small, "raw_wait_times.parquet")
    table = pq.read_table(path)
    cut = int(table.num_rows * 0.97)  # the tail holds repeated rows appended late
    os.makedirs(f"{scratch}/a")
    os.makedirs(f"{scratch}/b")
    pq.write_table(table.slice(0, cut), f"{scratch}/a/part.parquet")
    pq.write_table(table.slice(cut), f"{scratch}/b/part.parquet")
    first, late = spark.read.parquet(f"{scratch}/a"), spark.read.parquet(f"{scratch}/b")
    jobs.merge_ride_name_history(spark, f"{scratch}/h", first, first)
    merged = jobs.merge_ride_name_history(spark, f"{scratch}/h", first.unionByName(late), late)
    full = ride_name_history(spark.read.parquet(path))

    def key(r):
        return (r.ride_id, r.valid_from, r.ride_name)
    assert sorted(merged.collect(), key=key) == sorted(full.collect(), key=key)


def test_late_poll_splits_a_stored_name_run(spark, scratch):
    from waitline.plans import jobs
    polls = spark.createDataFrame([("r", "A", f"2026-03-01 {h:02d}:00:00") for h in range(10)], "ride_id string, ride_name string, t string")
    late = spark.createDataFrame([("r", "B", "2026-03-01 04:30:00")], polls.schema)
    polls, late = (d.select("ride_id", "ride_name", F.to_timestamp("t").alias("collected_at")) for d in (polls, late))
    jobs.merge_ride_name_history(spark, f"{scratch}/h", polls, polls)
    merged = jobs.merge_ride_name_history(spark, f"{scratch}/h", polls.unionByName(late), late)
    got = [(r.ride_name, r.polls, r.is_current) for r in merged.orderBy("valid_from").collect()]
    assert got == [("A", 5, False), ("B", 1, False), ("A", 5, True)]


def test_names_that_alternate_within_a_day(spark):
    from waitline.operators.rides import ride_name_history
    names = [(0, "A"), (1, "B"), (2, "A"), (2, "A"), (3, "B"), (3, "C"), (30, "C"), (31, "A")]
    polls = spark.createDataFrame([("r", n, h) for h, n in names], "ride_id string, ride_name string, h int")
    history = ride_name_history(polls.withColumn("collected_at", F.timestamp_seconds(F.col("h") * 3600)))
    got = [(r.ride_name, r.valid_from.hour + 24 * (r.valid_from.day - 1), r.polls) for r in history.orderBy("valid_from", "ride_name").collect()]
    assert got == [("A", 0, 1), ("B", 1, 1), ("A", 2, 2), ("B", 3, 1), ("C", 3, 2), ("A", 31, 1)]
