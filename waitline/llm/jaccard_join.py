"""Groups of documents whose word-shingle sets overlap, found without comparing all pairs.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold; the result is exact. The steps:

1. Equal sets are one class from the start, whatever their number.
2. A first index holds part of each set, its first shingles in hash order:
   enough that linked sets share a known number of entries there. Sets that
   share fewer with all others drop out.
3. Of the sets left, only the rarest shingles are posted; those of passages
   that many texts quote come last and are skipped, and so are partners whose
   size rules them out.
4. In each posting list every set is compared with one hub, the set that
   shares most with others. Sets similar to the hub take over its group instead
   of computing their own answers. Only sets left in different groups of one
   list are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm import wordhash
from waitline.llm.components import connected_components
from waitline.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75


def _fingerprint(own: np.ndarray) -> int:
    total = wordhash.mix(own + np.uint64(len(own))).sum(dtype=np.uint64)
    return int(np.asarray(total).astype(np.int64))


def _guaranteed(n):
    """Index entries that linked sets share at least, if the smaller has ``n`` shingles."""
    return n // 8 + 1


def _sizes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _fingerprint(s) if len(s) else None) for s in wordhash.shingle_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in sets], pa.int64()),
                                   pa.array([x[1] for x in sets], pa.int64())], names=["id", "n_shingles", "set_hash"])
    return run


def _entries(width: int, percent: int):
    """Index entries of each distinct set of a task: its first shingles in hash order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, keys, counts = [], [], []
            for own in wordhash.shingle_sets(batch.column(0), width):
                if not len(own) or (key := _fingerprint(own)) in seen:
                    continue
                seen.add(key)
                n = len(own)
                first = own[:n - -(-percent * n // 100) + _guaranteed(n)]
                tokens.append(first)
                keys.append(key)
                counts.append((len(first), n))
                if sum(x[0] for x in counts[-64:]) > 200_000 or len(counts) >= 2000:
                    yield _entry_batch(tokens, keys, counts)
                    tokens, keys, counts = [], [], []
            if tokens:
                yield _entry_batch(tokens, keys, counts)
    return run


def _entry_batch(tokens: list, keys: list, counts: list) -> pa.RecordBatch:
    each = [x[0] for x in counts]
    return pa.record_batch([np.concatenate(tokens).view(np.int64), np.repeat(np.array(keys, np.int64), each),
                            np.repeat(np.array([x[1] for x in counts], np.int32), each)], names=["token", "set_hash", "n"])


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [s.tobytes() for s in wordhash.shingle_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["set_hash", "shingles"])
    return run


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = np.frombuffer(packed.as_buffer(), np.int64)
            yield pa.record_batch([own, np.full(len(own), key), np.full(len(own), len(own), np.int32)],
                                  names=["token", "set_hash", "n"])


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last, x = [], None, None
            for hub, a, b in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                if hub != last:
                    last, x = hub, np.frombuffer(b.as_buffer(), np.uint64)
                y = np.frombuffer(a.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                both = int((x[at] == y).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("set_hash").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("set_hash").alias("b"), F.col("shingles").alias("b_set"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
    return cut_lineage(both.mapInArrow(_verified(percent), "a long, b long"), "links")


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. A text with fewer than ``width`` words has its whole word
    sequence as its one shingle. A null, empty or blank text has an empty set
    and links with nothing, not even with its like. Rows without an id take
    part in links but never name a group; a group of such rows alone has a null
    ``component_id``. Repeated rows come back as often as they came. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sizes = cut_lineage(rows.mapInArrow(_sizes(width), "id long, n_shingles long, set_hash long"), "sizes")
    classes = sizes.filter("set_hash is not null").groupBy("set_hash").agg(F.min("id").alias("id"))

    shared = (rows.select("text").mapInArrow(_entries(width, percent), "token long, set_hash long, n int")
              .repartition("token").dropDuplicates(["token", "set_hash"])
              .withColumn("df", F.count("*").over(Window.partitionBy("token"))).filter("df > 1"))
    # Sets that share fewer entries with all others than linked sets must are out.
    least = F.floor(F.ceil(F.col("n") * percent / 100) / 8) + 1
    close = (shared.groupBy("set_hash").agg(F.max("n").alias("n"), F.count("*").alias("found"))
             .filter(F.col("found") >= least).select("set_hash"))
    close = cut_lineage(close, "close")
    named = close.join(classes, "set_hash").filter("id is not null")
    texts = rows.join(named, "id").select("set_hash", "text").dropDuplicates(["set_hash"])
    sets = cut_lineage(texts.mapInArrow(_sets(width), "set_hash long, shingles binary"), "sets")

    # Of the rest, a set's rarest shingles are posted; those that no other set has stand for misses.
    own = (sets.mapInArrow(_unpacked, "token long, set_hash long, n int")
           .withColumn("df", F.count("*").over(Window.partitionBy("token"))).filter("df > 1")
           .groupBy("set_hash").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "token"))).alias("own"))
           .withColumn("kept", F.size("own") - F.ceil(F.col("n") * percent / 100).cast("int") + 1).filter("kept > 0"))
    posted = cut_lineage(own.select("set_hash", "n", (F.col("n") - F.size("own")).alias("single"),
                                    F.posexplode(F.expr("slice(own, 1, kept)")).alias("i", "own"))
                         .select("set_hash", "n", (F.col("single") / F.col("n")).alias("apart"), (F.col("single") + F.col("i")).alias("pos"),
                                 "own.token"), "posted")
    # Sizes must be close, and enough must be left from the first common shingle on.
    fits = f"""100 * least(n, other_n) >= {percent} * greatest(n, other_n)
               and (100 + {percent}) * least(n - pos, other_n - other_pos) >= {percent} * (n + other_n)"""
    hubs = posted.groupBy("token").agg(F.min(F.struct("apart", "set_hash", "n", "pos")).alias("hub"))
    pairs = (posted.join(hubs, "token").withColumn("other_n", F.col("hub.n")).withColumn("other_pos", F.col("hub.pos"))
             .filter(f"set_hash != hub.set_hash and {fits}")
             .select(F.col("set_hash").alias("a"), F.col("hub.set_hash").alias("b")).distinct())
    links = _links(pairs, sets, percent)

    groups = connected_components(links, "a", "b")
    grouped = cut_lineage(posted.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
                          .select("token", "set_hash", "n", "pos", F.coalesce("component", "set_hash").alias("component")), "posted")
    mixed = grouped.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("token")
    open_ = grouped.join(mixed, "token")
    other = open_.select("token", F.col("set_hash").alias("other"), F.col("n").alias("other_n"), F.col("pos").alias("other_pos"), F.col("component").alias("other_component"))
    rest = (open_.join(other, "token").filter(f"component < other_component and {fits}")
            .select(F.col("set_hash").alias("a"), F.col("other").alias("b")).distinct())
    links = links.unionByName(_links(rest, sets, percent))

    # Name each group of sets by its smallest document.
    groups = cut_lineage(connected_components(links, "a", "b"), "groups")
    of_set = (classes.join(groups.withColumnRenamed("node", "set_hash"), "set_hash", "left")
              .select("set_hash", "id", F.coalesce("component", "set_hash").alias("component")))
    names = of_set.groupBy("component").agg(F.min("id").alias("component_id"))
    named = of_set.join(names, "component").select("set_hash", "component_id")
    found = sizes.filter("set_hash is not null").join(named, "set_hash").select("id", "n_shingles", "component_id")
    alone = sizes.filter("set_hash is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumnRenamed("id", id_col)


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, so that a corpus keeps one text of each."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
