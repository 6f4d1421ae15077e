"""Exact de-duplication over an extendible-hash index kept on shared files.

The index has one entry per distinct text, found by grouping on the hash and
the text itself: equal hashes chain, and only equal bytes share an entry. Each
task combines its own copies first, so a text that fills a third of the corpus
costs one row per task. A bucket owns a range of hashes; one with too many
entries is split in two, doubling the directory when its depth demands it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from waitline.session import cut_lineage, work_dir

BUCKET_ENTRIES = 1_000_000


def build_directory(entries: DataFrame, capacity: int) -> list[tuple[int, int]]:
    """Buckets ``(prefix, depth)`` that together own every hash, each within ``capacity``.

    A bucket owns the hashes whose first ``depth`` bits are ``prefix``. Only
    counts of overfull buckets' halves reach the driver: about one number per
    ``capacity`` entries.
    """
    buckets, full, depth = [], [0] if entries.count() > capacity else [], 0
    if not full:
        return [(0, 0)]
    while full and depth < 62:
        depth += 1
        prefix = F.shiftrightunsigned("key", 64 - depth)
        inside = entries if depth == 1 else entries.join(
            entries.sparkSession.createDataFrame([(p,) for p in full], "parent long"),
            F.shiftrightunsigned("key", 65 - depth) == F.col("parent"), "left_semi")
        counts = dict(inside.groupBy(prefix.alias("p")).count().collect())
        halves = [2 * p + half for p in full for half in (0, 1)]
        buckets += [(p, depth) for p in halves if counts.get(p, 0) <= capacity]
        full = [p for p in halves if counts.get(p, 0) > capacity]
    return sorted(buckets + [(p, depth) for p in full], key=lambda b: b[0] << (62 - b[1]))


def write_index(entries: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> None:
    """Write ``entries`` (with their hash as ``key``) to ``path``, a folder per bucket."""
    buckets = build_directory(entries, capacity)
    depth = max(d for _, d in buckets)
    slots = [(slot, n) for n, (p, d) in enumerate(buckets) for slot in range(p << (depth - d), (p + 1) << (depth - d))]
    directory = entries.sparkSession.createDataFrame(slots, "slot long, bucket int")
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    owned = entries.withColumn("slot", slot).join(directory, "slot").drop("slot")
    owned.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per row of ``docs``, telling which row of its group of equal texts stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256, bucket``. The
    largest id of a group stays. A null text counts as empty. Rows without an id
    stay only if no row of their group has one; fully repeated rows share their
    fate. Other columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = F.xxhash64("text").alias("key")
    entries = (rows.groupBy(key, "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = cut_lineage(entries, "entries")
    path = work_dir(docs.sparkSession, "text-index") + "/buckets"
    write_index(entries, path, capacity)
    index = docs.sparkSession.read.schema(StructType([*entries.schema, StructField("bucket", IntegerType())])).parquet(path)
    return (rows.select("id", key, F.sha2("text", 256).alias("text_sha256"))
            .join(index, ["key", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", "bucket"))


def exact_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts a corpus should keep."""
    return exact_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
