"""Ingestion of landed documents and the landing-area reports.

Jobs read the landed envelopes with a fixed schema and parse each document once.
Its wait and forecast rows and the quarantine of invalid documents, with their
reason, become part of the raw tables in one commit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waitline.operators import ingest
from waitline.plans.inputs import Inputs
from waitline.schemas import FORECAST_COLUMNS, WAIT_COLUMNS, WEATHER_COLUMNS
from waitline.session import use_utc, work_dir, written_once
from waitline.sources import landing, storage
from waitline.sources.tables import table_path, with_park_name
from waitline.sources.warehouse import (QUARANTINE_LIVE, QUARANTINE_WEATHER, Parts, commit, contents, read_raw,
                                        write_load)

LIVE, WEATHER = "live", "weather"


@dataclass
class Loaded:
    """Parts and row counts per table, written but not committed yet."""
    parts: dict[str, Parts]
    counts: dict[str, int]


@dataclass
class Appended:
    """Rows appended per target table by one ingestion run."""
    counts: dict


def live_tables(validated: DataFrame, per_poll: bool) -> dict[str, DataFrame]:
    """What parsed live documents add to each table. With ``per_poll`` a poll
    with any invalid document loads nothing."""
    good = ingest.drop_polls_with_invalid(validated) if per_poll else validated.where(F.col("reason").isNull())
    rides = ingest.attractions(good)
    return {"raw_wait_times": ingest.flatten_wait_rows(rides).select(*WAIT_COLUMNS),
            "raw_forecast": ingest.flatten_forecast_rows(rides).select(*FORECAST_COLUMNS),
            QUARANTINE_LIVE: _quarantined(validated)}


def weather_tables(validated: DataFrame) -> dict[str, DataFrame]:
    good = validated.where(F.col("reason").isNull())
    return {"raw_weather": ingest.flatten_weather_rows(good).select(*WEATHER_COLUMNS), QUARANTINE_WEATHER: _quarantined(validated)}


def _quarantined(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).drop("doc").withColumn("collected_date", F.to_date("collected_at"))


def write_documents(envelopes: DataFrame, warehouse: str, kind: str, per_poll: bool = False) -> Loaded:
    """Parse landed documents once and write the rows of every table.

    The parsed documents are kept as a table until all rows are written, so no
    output parses them again, even if an executor is lost.
    """
    parts, counts = {}, {}
    with written_once((ingest.validate_live if kind == LIVE else ingest.validate_weather)(envelopes), f"parsed-{kind}") as validated:
        for name, rows in (live_tables(validated, per_poll) if kind == LIVE else weather_tables(validated)).items():
            obs = Observation(name)
            parts[name] = write_load(rows.observe(obs, F.count(F.lit(1)).alias("rows")), warehouse, name)
            counts[name] = storage.observed_rows(obs)
    return Loaded(parts, counts)


def ingest_live(spark: SparkSession, landing_path: str, warehouse: str, per_poll: bool = True,
                fmt: str = "parquet") -> Appended:
    """Validate landed live documents and append wait and forecast rows, both or none.

    With ``per_poll`` (the scheduled behaviour) a poll with any invalid
    document loads nothing.
    """
    use_utc(spark)
    loaded = write_documents(landing.read_live(spark, landing_path, fmt), warehouse, LIVE, per_poll)
    commit(spark, warehouse, loaded.parts)
    return Appended(loaded.counts)


def ingest_weather(spark: SparkSession, landing_path: str, warehouse: str, fmt: str = "parquet") -> Appended:
    """Validate landed weather documents and append one raw row per valid one."""
    use_utc(spark)
    loaded = write_documents(landing.read_weather(spark, landing_path, fmt), warehouse, WEATHER)
    commit(spark, warehouse, loaded.parts)
    return Appended(loaded.counts)


def first_deliveries(envelopes: DataFrame, keys: list[str]) -> DataFrame:
    """One envelope per document, the one with the lowest payload id; copies agree in ``keys`` and body.

    Bodies are compared by SHA-256, so only short rows are shuffled.
    """
    first = (envelopes.groupBy(*keys, F.sha2("body", 256), F.length("body"))
             .agg(F.min("payload_id").alias("payload_id")).select("payload_id"))
    return envelopes.join(first, "payload_id", "left_semi")


def replay_landing(spark: SparkSession, warehouse: str, landings: dict[str, str], fmt: str = "parquet") -> Appended:
    """Replay whole landings into their raw tables, in place of all rows there.

    ``landings`` names the folder of live documents, weather documents or both.
    Each document is judged alone, and redelivered ones count once. Readers see the
    old tables until all new ones are complete. The last document replayed is
    noted, so that a later stream run takes only those that landed after it.
    """
    use_utc(spark)
    before = contents(spark, warehouse)
    loaded, marks = Loaded({}, {}), {}
    for kind, path in landings.items():
        envelopes = (landing.read_live if kind == LIVE else landing.read_weather)(spark, path, fmt)
        last = envelopes.agg(F.max("payload_id")).first()[0]
        if last is not None:
            marks[replayed(kind)] = last
        once = first_deliveries(envelopes.where(F.col("payload_id") <= F.lit(last)), ["park_id", "collected_at"] if kind == LIVE else ["collected_at"])
        own = write_documents(once, warehouse, kind)
        loaded.parts.update(own.parts)
        loaded.counts.update(own.counts)
    commit(spark, warehouse, loaded.parts, marks=marks, replaces=before)
    return Appended(loaded.counts)


def replayed(kind: str) -> str:
    """The mark that holds the last landed document a replay has covered."""
    return f"replayed {kind}"


def rebuild_raw(spark: SparkSession, landing_path: str, warehouse: str, fmt: str = "parquet") -> Appended:
    """Replay the landed live documents into fresh raw wait and forecast tables."""
    return replay_landing(spark, warehouse, {LIVE: landing_path}, fmt)


# ---- queries over a tables folder ---------------------------------------------------------

def validate_live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed live document the ingest rejects, with the first reason."""
    return ingest.invalid_live_report(Inputs(spark, tables_dir).live_payloads)


def validate_weather_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.invalid_weather_report(Inputs(spark, tables_dir).weather_payloads)


def explode_live_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.live_entities(Inputs(spark, tables_dir).live_payloads)


def flatten_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wait rows of each valid live document (judged alone), with payload_id."""
    return ingest.wait_rows(Inputs(spark, tables_dir).live_payloads, per_poll=False)


def flatten_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.forecast_rows(Inputs(spark, tables_dir).live_payloads, per_poll=False)


def flatten_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.weather_rows(Inputs(spark, tables_dir).weather_payloads)


def ingest_live_payloads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run the batch live ingestion into ``warehouse`` (a fresh folder by default)
    and return the appended wait rows as written."""
    warehouse = warehouse or work_dir(spark, "ingest-live")
    ingest_live(spark, table_path(tables_dir, "live_payloads"), warehouse, per_poll=True)
    return read_raw(spark, warehouse, "raw_wait_times")


def ingest_weather_payloads(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or work_dir(spark, "ingest-weather")
    ingest_weather(spark, table_path(tables_dir, "weather_payloads"), warehouse)
    return read_raw(spark, warehouse, "raw_weather")


def rebuild_raw_from_landing(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    warehouse = warehouse or work_dir(spark, "rebuild-raw")
    rebuild_raw(spark, table_path(tables_dir, "live_payloads"), warehouse)
    return read_raw(spark, warehouse, "raw_wait_times")


def landing_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC poll date: documents, late ones (> 1 h), the largest
    delay in whole seconds, and redeliveries of an identical document."""
    i = Inputs(spark, tables_dir)
    live = i.live_payloads.select(F.lit("live").alias("source"), "park_id", "collected_at", "landed_at", "body")
    weather = i.weather_payloads.select(F.lit("weather").alias("source"), F.lit(None).cast("string").alias("park_id"),
                                        "collected_at", "landed_at", "body")
    docs = live.unionByName(weather).select(
        "source", "park_id", "collected_at", F.to_date("collected_at").alias("collected_date"),
        (F.unix_micros("landed_at") - F.unix_micros("collected_at")).alias("delay_us"),
        F.sha2("body", 256).alias("body_hash"), F.length("body").alias("body_len"))
    copies = (docs.groupBy("source", "collected_date", "park_id", "collected_at", "body_hash", "body_len")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("delay_us") > 3_600_000_000).alias("late"),
                   F.max("delay_us").alias("max_delay_us")))
    return (copies.groupBy("source", "collected_date")
            .agg(F.sum("n").alias("documents"), F.sum("late").alias("late_documents"),
                 F.max("max_delay_us").alias("max_delay_us"), F.sum(F.col("n") - 1).alias("redelivered"))
            .select("source", "collected_date", F.col("documents").cast("long"),
                    F.col("late_documents").cast("long"),
                    F.expr("max_delay_us div 1000000").cast("long").alias("max_delay_seconds"),
                    F.col("redelivered").cast("long")))


def live_entity_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities per requested park and entity type, to track park coverage."""
    i = Inputs(spark, tables_dir)
    counts = (ingest.live_entities(i.live_payloads).groupBy("park_id", "entity_type")
              .agg(F.count(F.lit(1)).alias("entities"),
                   F.count_distinct("entity_id").alias("distinct_ids"),
                   F.count_distinct("payload_id").alias("documents")))
    named = with_park_name(counts, i.parks)
    return named.select("park_id", "entity_type", "park_name", "entities", "distinct_ids", "documents")
