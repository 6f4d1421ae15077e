"""Validating and flattening landed API documents into raw rows.

Documents are parsed once into VARIANT. Validation, entity explosion and the
typed projections all read that one parsed column, and all of it is
narrow (no shuffle): each document is judged and flattened on its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.functions.json_checks import (
    absent,
    any_of,
    get,
    instant,
    integer_or_null,
    number_or_null,
    time_ok,
    wall_clock,
)
from waitline.schemas import FORECAST_COLUMNS, WAIT_COLUMNS, WEATHER_COLUMNS
from waitline.sources.tables import bounded_broadcast, spread_scan

ATTRACTION = "ATTRACTION"

# Reasons a live document is rejected, in the order they are tested.
LIVE_REASONS = ["not_json", "no_live_data", "no_entity_type", "no_id_or_name",
                "bad_forecast_entry", "bad_number", "bad_time"]

# Reasons a weather document is rejected, in the order they are tested.
WEATHER_REASONS = ["not_json", "no_current", "missing_field", "bad_number"]

# Fields of the weather document's "current" object and the raw columns they fill
# (renamed only; temperature is already in degrees Fahrenheit, wind in km/h).
WEATHER_FIELDS = [
    ("temperature_2m", "temperature_f", "double"),
    ("relative_humidity_2m", "humidity_pct", "int"),
    ("precipitation", "precipitation_mm", "double"),
    ("weather_code", "weather_code", "int"),
    ("wind_speed_10m", "wind_speed_kmh", "double"),
]
WEATHER_INTEGER_FIELDS = {"relative_humidity_2m", "weather_code"}


def parse_documents(envelopes: DataFrame) -> DataFrame:
    """Add ``doc``: the body parsed as VARIANT (NULL when it is not JSON).

    The parsed value comes out of a one-row generator. Filters on checks
    derived from ``doc`` then stop above the generator instead of being
    pushed below it with the parse inlined into every reference, so each
    document is parsed exactly once.
    """
    parsed = F.inline(F.array(F.struct(F.try_parse_json("body").alias("doc"))))
    return spread_documents(envelopes).select(*envelopes.columns, parsed)


def spread_documents(envelopes: DataFrame) -> DataFrame:
    """Spread a batch of envelopes over every core before parsing.

    Parsing dominates ingestion, so a landing held in a few files is
    hash-partitioned on ``payload_id`` rather than parsed by a few tasks.
    """
    return spread_scan(envelopes, "payload_id")


def _is_object(doc: Column) -> Column:
    return get(doc, "$", "map<string,variant>").isNotNull()


def _entities(doc: Column) -> Column:
    return get(doc, "$.liveData", "array<variant>")


def _is_attraction(e: Column) -> Column:
    return F.coalesce(get(e, "$.entityType", "string") == F.lit(ATTRACTION), F.lit(False))


def _forecast(e: Column) -> Column:
    return get(e, "$.forecast", "array<variant>")


def live_reason(doc: Column) -> Column:
    """The first rule a live document breaks, or NULL when it is valid.

    Only attractions are checked beyond ``entityType``: other entities are
    skipped by the flattening and may lack ids or carry odd forecasts.
    """
    entities = _entities(doc)

    def attraction_breaks(pred):
        return any_of(entities, lambda e: _is_attraction(e) & pred(e))

    no_type = any_of(entities, lambda e: absent(e, "$.entityType"))
    no_id_or_name = attraction_breaks(lambda e: absent(e, "$.id") | absent(e, "$.name"))
    bad_entry = attraction_breaks(lambda e: any_of(
        _forecast(e), lambda f: absent(f, "$.time") | absent(f, "$.waitTime") | absent(f, "$.percentage")))
    bad_number = attraction_breaks(lambda e: ~integer_or_null(get(e, "$.queue.STANDBY.waitTime")) | any_of(
        _forecast(e), lambda f: ~integer_or_null(get(f, "$.waitTime")) | ~integer_or_null(get(f, "$.percentage"))))
    bad_time = attraction_breaks(lambda e: ~time_ok(get(e, "$.queue.RETURN_TIME.returnStart")) | any_of(
        _forecast(e), lambda f: ~time_ok(get(f, "$.time"))))
    return (F.when(doc.isNull() | ~_is_object(doc), F.lit("not_json"))
            .when(entities.isNull(), F.lit("no_live_data"))
            .when(no_type, F.lit("no_entity_type"))
            .when(no_id_or_name, F.lit("no_id_or_name"))
            .when(bad_entry, F.lit("bad_forecast_entry"))
            .when(bad_number, F.lit("bad_number"))
            .when(bad_time, F.lit("bad_time")))


def weather_reason(doc: Column) -> Column:
    """The first rule a weather document breaks, or NULL when it is valid."""
    current = get(doc, "$.current")
    current_obj = get(current, "$", "map<string,variant>")
    missing = None
    bad = None
    for key, _, _ in WEATHER_FIELDS:
        m = absent(current, f"$.{key}")
        b = ~number_or_null(get(current, f"$.{key}"), integer=key in WEATHER_INTEGER_FIELDS)
        missing = m if missing is None else (missing | m)
        bad = b if bad is None else (bad | b)
    return (F.when(doc.isNull() | ~_is_object(doc), F.lit("not_json"))
            .when(current_obj.isNull(), F.lit("no_current"))
            .when(missing, F.lit("missing_field"))
            .when(bad, F.lit("bad_number")))


def validate_live(envelopes: DataFrame) -> DataFrame:
    """Parsed live envelopes with ``reason`` (NULL for a valid document)."""
    parsed = parse_documents(envelopes)
    return parsed.withColumn("reason", live_reason(F.col("doc")))


def validate_weather(envelopes: DataFrame) -> DataFrame:
    parsed = parse_documents(envelopes)
    return parsed.withColumn("reason", weather_reason(F.col("doc")))


def invalid_live_report(envelopes: DataFrame) -> DataFrame:
    """One row per rejected live document: payload, park, poll time, reason."""
    return (validate_live(envelopes).where(F.col("reason").isNotNull())
            .select("payload_id", "park_id", "collected_at", "reason"))


def invalid_weather_report(envelopes: DataFrame) -> DataFrame:
    return (validate_weather(envelopes).where(F.col("reason").isNotNull())
            .select("payload_id", "collected_at", "reason"))


def drop_polls_with_invalid(validated: DataFrame) -> DataFrame:
    """Keep valid documents whose poll (shared ``collected_at``) has no invalid one.

    The set of spoiled polls is tiny next to the documents, so it is
    broadcast (after a size check) and applied as a map-side anti join.
    """
    spoiled = validated.where(F.col("reason").isNotNull()).select("collected_at").distinct()
    good = validated.where(F.col("reason").isNull())
    return good.join(bounded_broadcast(spoiled), on="collected_at", how="left_anti")


def explode_entities(parsed: DataFrame) -> DataFrame:
    """One row per ``liveData`` element, with its 0-based position.

    Documents that are not objects or lack the array give no rows. The
    envelope's (requested) park id and poll time tag every row.
    """
    return (parsed.select("payload_id", "park_id", "collected_at",
                          F.posexplode(_entities(F.col("doc"))).alias("position", "entity"))
            .withColumn("position", F.col("position").cast("int")))


def live_entities(envelopes: DataFrame) -> DataFrame:
    """Entity summary rows of every parseable live document."""
    e = F.col("entity")
    return (explode_entities(parse_documents(envelopes))
            .select("payload_id", "park_id", "collected_at", "position",
                    get(e, "$.id", "string").alias("entity_id"),
                    get(e, "$.name", "string").alias("entity_name"),
                    get(e, "$.entityType", "string").alias("entity_type"),
                    get(e, "$.status", "string").alias("status")))


def attractions(parsed: DataFrame) -> DataFrame:
    """Exploded entities whose type is exactly ATTRACTION."""
    return explode_entities(parsed).where(_is_attraction(F.col("entity")))


def flatten_wait_rows(attraction_rows: DataFrame) -> DataFrame:
    """Typed wait rows (raw_wait_times columns plus payload_id)."""
    e = F.col("entity")
    return attraction_rows.select(
        "payload_id",
        get(e, "$.id", "string").alias("ride_id"),
        get(e, "$.name", "string").alias("ride_name"),
        "park_id",
        get(e, "$.status", "string").alias("status"),
        get(e, "$.queue.STANDBY.waitTime", "int").alias("standby_wait"),
        get(e, "$.queue.RETURN_TIME.state", "string").alias("lightning_lane_state"),
        instant(get(e, "$.queue.RETURN_TIME.returnStart", "string")).alias("lightning_lane_return_start"),
        "collected_at",
        F.to_date("collected_at").alias("collected_date"))


def flatten_forecast_rows(attraction_rows: DataFrame) -> DataFrame:
    """Typed forecast rows, one per forecast element (absent/empty gives none)."""
    e = F.col("entity")
    exploded = attraction_rows.select(
        "payload_id", "park_id", "collected_at",
        get(e, "$.id", "string").alias("ride_id"),
        get(e, "$.name", "string").alias("ride_name"),
        F.explode(_forecast(e)).alias("f"))
    f = F.col("f")
    text = get(f, "$.time", "string")
    return exploded.select(
        "payload_id", "ride_id", "ride_name", "park_id",
        instant(text).alias("forecasted_time"),
        get(f, "$.waitTime", "int").alias("wait_time"),
        get(f, "$.percentage", "int").alias("percentage"),
        "collected_at",
        wall_clock(text).alias("forecasted_local"),
        F.to_date("collected_at").alias("collected_date"))


def flatten_weather_rows(valid: DataFrame) -> DataFrame:
    """One typed raw_weather row (plus payload_id) per valid weather document."""
    cur = get(F.col("doc"), "$.current")
    cols = [get(cur, f"$.{key}", type_).alias(name) for key, name, type_ in WEATHER_FIELDS]
    return valid.select("payload_id", "collected_at", *cols, F.to_date("collected_at").alias("collected_date"))


def valid_live_documents(envelopes: DataFrame, per_poll: bool) -> DataFrame:
    """Valid documents; with ``per_poll`` a poll with any invalid document is dropped whole."""
    validated = validate_live(envelopes)
    if per_poll:
        return drop_polls_with_invalid(validated)
    return validated.where(F.col("reason").isNull())


def wait_rows(envelopes: DataFrame, per_poll: bool = False) -> DataFrame:
    return flatten_wait_rows(attractions(valid_live_documents(envelopes, per_poll)))


def forecast_rows(envelopes: DataFrame, per_poll: bool = False) -> DataFrame:
    return flatten_forecast_rows(attractions(valid_live_documents(envelopes, per_poll)))


def weather_rows(envelopes: DataFrame) -> DataFrame:
    validated = validate_weather(envelopes)
    return flatten_weather_rows(validated.where(F.col("reason").isNull()))


RAW_WAIT_COLUMNS = WAIT_COLUMNS
RAW_FORECAST_COLUMNS = FORECAST_COLUMNS
RAW_WEATHER_COLUMNS = WEATHER_COLUMNS
