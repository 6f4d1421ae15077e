"""Chat rendering of logged conversations, without the snapshots that longer logs contain.

A chat service often logs a conversation anew after each turn. Each turn gets
the hash of all turns up to it; a conversation whose last hash is an inner hash
of another is a snapshot of that one and is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.session import cut_lineage


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv, turn, role, text) with ``place`` from 1 and two hashes of the turns so far."""
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = [F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    return (turns.withColumn("place", F.row_number().over(order))
            .withColumn("h1", F.xxhash64("place", *filled)).withColumn("h2", F.xxhash64(F.lit("b"), *filled, "place"))
            .withColumn("h1", F.bit_xor("h1").over(so_far)).withColumn("h2", F.bit_xor("h2").over(so_far))
            .withColumn("inner", F.lead("place").over(order).isNotNull()))


def render_chats(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Maximal conversations as ``id_col, n_turns, n_logged, text``.

    Each turn becomes ``<|role|>``, a line feed, its text and ``<|end|>``; the
    characters ``<|`` within a text are written ``<||``, so no text can open a
    turn. Of equal conversations the smallest id stays; ``n_logged`` counts
    them. Turns are ordered by ``turn``, then role and text; fully repeated turns
    count once, null roles are ``unknown`` and null texts empty. Turns without a
    conversation id belong together under a null id. Other columns are ignored.
    """
    rows = turns.select(F.col(id_col).alias("conv"), "turn", "role", "text").distinct()
    hashed = cut_lineage(prefix_hashes(rows), "turns")
    ends = (hashed.filter("not inner").groupBy("place", "h1", "h2")
            .agg(F.min("conv").alias("conv"), F.count("*").alias("n_logged")))
    inner = hashed.filter("inner").select("place", "h1", "h2").distinct()
    kept = ends.join(inner, ["place", "h1", "h2"], "left_anti").select(F.col("conv").alias("kept"), "n_logged")
    turn = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"),
                    F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("<||")), F.lit("<|end|>\n"))
    return (hashed.join(kept, F.col("conv").eqNullSafe(F.col("kept")))
            .groupBy("conv").agg(F.count("*").alias("n_turns"), F.max("n_logged").alias("n_logged"),
                                 F.sort_array(F.collect_list(F.struct("place", turn.alias("said")))).alias("said"))
            .select(F.col("conv").alias(id_col), "n_turns", "n_logged", F.array_join("said.said", "").alias("text")))


def training_chats(spark, tables_dir: str) -> DataFrame:
    """Logged conversations as training text, each conversation once and at its full length."""
    return render_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
