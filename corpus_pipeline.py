"""Prepare a text corpus for training, stage by stage.

Each stage reads what the one before has written and returns what it keeps:
toxic documents go, then lines that repeat earlier ones, then all but one of each
group of near-duplicates; the rest is mixed by source and encoded as pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import jaccard_join, line_dedup, mixing, piece_transducer, toxicity
from waitline.llm.columns import set_aside
from waitline.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, lets pass.

    Rows without an id are judged by the same model under a hash of their text.
    """
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    docs, given = set_aside(docs)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    toxic = toxicity.score_toxicity(keyed, model, id_col="_row").filter("predicted = 1").select("_row").distinct()
    return keyed.join(toxic, "_row", "left_anti").select(*given)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; documents without an id stay."""
    leaders = jaccard_join.jaccard_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.filter("doc_id is null").unionByName(docs.join(leaders, "doc_id", "left_semi").select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix reads it: all once at least, those of small sources up to twice."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of every document, and whether they decode to its text."""
    return piece_transducer.encode_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
