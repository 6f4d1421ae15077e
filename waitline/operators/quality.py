"""Data quality of the raw tables: repeated loads, rule breaks, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.functions.columns import row_digest
from waitline.sources.tables import bounded_broadcast

QUARANTINE_REASONS = ["null_ride_id", "negative_wait", "unknown_park"]


def repeat_groups(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL): their date and copy count ``n``.

    Rows are told apart by a digest of their values, not by the values themselves.
    """
    rows = raw.select("collected_date", *row_digest(raw.columns))
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))


def duplicate_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and collected_date: rows, distinct rows, repeats, largest group."""
    out = None
    for name, df in tables.items():
        g = repeat_groups(df)
        part = (g.groupBy("collected_date")
                .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                     F.max("n").alias("largest_group"))
                .select(F.lit(name).alias("table_name"), "collected_date", F.col("rows").cast("long"),
                        "distinct_rows", (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                        "largest_group"))
        out = part if out is None else out.unionByName(part)
    return out


def _known(df: DataFrame, parks: DataFrame) -> DataFrame:
    ids = bounded_broadcast(parks.select("park_id").withColumn("_known", F.lit(True)))
    return df.join(ids, "park_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))


def data_quality_report(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Daily counts of rule breaks in the raw wait table.

    Repeats come from groups of equal rows, every other rule from plain counts.
    """
    def rows_where(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    day = F.struct("collected_date").alias("_day")  # as a struct, a missing date equals another one
    repeats = repeat_groups(raw).groupBy(day).agg(F.sum(F.col("n") - 1).alias("repeated_rows"))
    counts = (_known(raw, parks).groupBy(day)
              .agg(F.count(F.lit(1)).alias("rows"),
                   rows_where(F.col("ride_id").isNull()).alias("null_ride_ids"),
                   rows_where(F.col("ride_name").isNull()).alias("null_ride_names"),
                   rows_where(F.col("standby_wait") < 0).alias("negative_waits"),
                   rows_where(~F.col("_known")).alias("unknown_parks"),
                   rows_where(F.col("status").isNull()).alias("null_status"),
                   rows_where((F.col("status") == "OPERATING") & F.col("standby_wait").isNull())
                   .alias("operating_without_wait")))
    return counts.join(repeats, "_day").select("_day.collected_date", "rows", "null_ride_ids", "null_ride_names", "negative_waits", "unknown_parks",
                                               "null_status", "repeated_rows", "operating_without_wait")


def with_quarantine_reason(raw: DataFrame, parks: DataFrame) -> DataFrame:
    """Every raw row with the first rule it breaks, or NULL when clean."""
    cols = raw.columns
    k = _known(raw, parks)
    reason = (F.when(F.col("ride_id").isNull(), F.lit("null_ride_id"))
              .when(F.coalesce(F.col("standby_wait") < 0, F.lit(False)), F.lit("negative_wait"))
              .when(~F.col("_known"), F.lit("unknown_park")))
    return k.select(*cols, reason.alias("reason"))
