"""Mix sources to target weights by temperature, with whole documents in shuffled blocks.

Weights are the sources' token shares raised to an exponent and normalised;
the exponent is bisected until the mix meets a target entropy or a limit on
repetition. The budget is the smallest that takes every source in full once, so
no document is lost: sources below their weight are repeated, each time in a new
order of blocks, the last time only up to the source's budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm.columns import set_aside

BLOCK_TOKENS = 1_000_000
MAX_REPEATS = 2.0


def mixing_weights(tokens: dict, exponent: float) -> dict:
    most = max(tokens.values())
    raised = {k: (v / most) ** exponent for k, v in tokens.items()}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def repeats(tokens: dict, exponent: float) -> dict:
    """How often each source is read when the least favoured one is read once."""
    ratio = {k: w / tokens[k] for k, w in mixing_weights(tokens, exponent).items()}
    least = min(ratio.values())
    return {k: round(r / least, 9) for k, r in ratio.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def fit_exponent(tokens: dict, max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] of the flattest mix within the limits.

    0 gives equal weights, 1 the natural shares. With ``target_entropy`` the mix
    is made as flat as that entropy and no flatter.
    """
    def too_flat(a: float) -> bool:
        return (max_repeats is not None and max(repeats(tokens, a).values()) > max_repeats
                or target_entropy is not None and entropy(mixing_weights(tokens, a)) > target_entropy)

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                max_repeats: float | None = MAX_REPEATS, target_entropy: float | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, with ``mix_epoch, mix_block, mix_order``.

    Sorting by these three gives each source's reading order. Tokens are words.
    Every row is read at least once. Rows without a source form a source of
    their own; texts without words cost nothing and come along with their
    block. An empty table gives an empty result. Columns of ``docs`` are kept,
    but for earlier ones of the three names. One total per source reaches the
    driver.
    """
    spark = docs.sparkSession
    docs, given = set_aside(docs.drop("mix_epoch", "mix_block", "mix_order"))
    words = F.coalesce(F.size(F.split(F.trim(F.col(text_col)), r"\s+")), F.lit(0))
    words = F.when(F.coalesce(F.trim(F.col(text_col)), F.lit("")) == "", 0).otherwise(words).cast("long")
    source = F.coalesce(F.xxhash64(F.col(source_col)), F.lit(0))
    totals = {r[0]: r[1] for r in docs.groupBy(source).agg(F.sum(words)).collect()}
    full = {k: v for k, v in totals.items() if v}
    times = repeats(full, fit_exponent(full, max_repeats, target_entropy)) if full else {}
    plan = spark.createDataFrame(
        [(k, v, int(times.get(k, 1)), int((times.get(k, 1) % 1) * v), max(1, -(-v // block_tokens))) for k, v in totals.items()],
        "_source long, _tokens long, _whole int, _rest long, _blocks long")

    identity = F.xxhash64(F.col(id_col), F.length(text_col), F.lit(seed))
    placed = (docs.withColumns({"_source": source, "_words": words, "_row": identity}).join(F.broadcast(plan), "_source")
              .withColumn("_own_block", F.pmod("_row", "_blocks")))
    order = F.xxhash64("_source", "_own_block", F.col("_whole") + 1, F.lit(seed))
    # The last, partial epoch: blocks in their new order while the budget lasts, the one at its end in part.
    tally = placed.filter("_rest > 0").groupBy("_source", "_own_block", "_whole", "_rest").agg(F.sum("_words").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("_source").orderBy(order, "_own_block")) - F.col("_size")
    cut = (tally.withColumn("_left", F.col("_rest") - before).filter("_left > 0")
           .select("_source", "_own_block", "_left", (F.col("_left") < F.col("_size")).alias("_partial")))
    again = placed.join(cut, ["_source", "_own_block"])
    row_order = F.xxhash64("_row", F.col("_whole") + 1)
    used = F.sum("_words").over(Window.partitionBy("_source", "_own_block").orderBy(row_order)) - F.col("_words")
    last = (again.filter("not _partial").select(*placed.columns)
            .unionByName(again.filter("_partial").withColumn("_used", used).filter("_used < _left").select(*placed.columns))
            .withColumn("mix_epoch", F.col("_whole") + 1))
    read = placed.withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("_whole")))).unionByName(last)
    return (read.withColumn("mix_block", F.xxhash64("_source", "_own_block", "mix_epoch", F.lit(seed)))
            .withColumn("mix_order", F.xxhash64("_row", "mix_epoch"))
            .select(*given, "mix_epoch", "mix_block", "mix_order"))


def mixed_reading_order(spark, tables_dir: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order, with no source read over twice."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "mix_epoch", "mix_block", "mix_order")
