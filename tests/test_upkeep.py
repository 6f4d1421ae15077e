"""One warehouse under loads, streams, rebuilds, archiving and recovery."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from waitline.operators import ingest
from waitline.schemas import RAW_WAIT_TIMES
from waitline.sources import warehouse
from waitline.sources.warehouse import read_raw

WAITS = "raw_wait_times"


class Landing:
    """A tables folder in which the documents of another arrive file by file."""

    def __init__(self, source, folder, files):
        self.folder, self.left = folder, []
        for name in ("live_payloads", "weather_payloads"):
            os.makedirs(f"{folder}/{name}")
            rows = pq.read_table(f"{source}/{name}.parquet").sort_by("payload_id")
            size = -(-rows.num_rows // files)
            self.left.append([(f"{folder}/{name}/{k}.parquet", rows.slice(k * size, size)) for k in range(files)])
        pq.write_table(pq.read_table(f"{source}/parks.parquet"), f"{folder}/parks.parquet")

    def more(self):
        for files in self.left:
            path, rows = files.pop(0)
            pq.write_table(rows, path)


def _waits(envelopes):
    return ingest.wait_rows(envelopes).drop("payload_id")


@pytest.fixture()
def polls(spark):
    """Made-up polls of two rides over six days, some with nulls and one repeated."""
    start = dt.datetime(2026, 4, 1, 0, 20, tzinfo=dt.timezone.utc)
    rows = [(r, n, "p0", s, w, None, None, at, at.date()) for k in range(6 * 24) for at in [start + dt.timedelta(hours=k)]
            for r, n, s, w in [("a", "A", "OPERATING", k % 50), ("b", None, None, None), ("b", "B ", "DOWN", -5)]]
    return spark.createDataFrame([*rows, rows[0]], RAW_WAIT_TIMES)


def test_a_job_notices_that_another_replaced_its_rows(spark, polls, scratch):
    done = warehouse.commit(spark, scratch, {WAITS: warehouse.write_load(polls, scratch, WAITS)})
    other = warehouse.write_load(polls.limit(1), scratch, WAITS)
    warehouse.commit(spark, scratch, {WAITS: other}, replaces=done)
    for change in ({"remove": done.tables}, {"replaces": done}):
        with pytest.raises(warehouse.ChangedMeanwhile):
            warehouse.commit(spark, scratch, {}, **change)
    assert read_raw(spark, scratch, WAITS).count() == 1
