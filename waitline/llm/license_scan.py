"""Licence scan by a positional index of rare licence words.

Templates are word sequences. Their words are posted with their offsets; a
template is looked up only by its rarest word in the corpus. Each hit names a
start, hits of the other words at the same start add up, and a template counts
where its mandatory key phrase is complete and enough of its weight is found.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.llm.bind import bind
from waitline.session import cut_lineage

#: Phrases whose every place counts as a mention of the licence.
PHRASES = {
    "general public license": ("gnu general public license", "gpl"),
    "apache": ("apache license", "apache"),
    "creative commons": ("cc by", "cc-by"),
    "mit": ("mit license", "mit"),
}
#: Longer notices by label: the text, and the key phrase it must hold in full.
NOTICES = {
    "gpl-3.0": ("licensed under the gnu general public license version 3", "general public license version 3"),
    "gpl-2.0": ("licensed under the gnu general public license version 2", "general public license version 2"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc-by-sa-4.0": ("licensed under cc by sa 4 0", "cc by sa 4 0"),
    "cc-by-4.0": ("licensed under cc by 4 0", "cc by 4 0"),
    "mit-notice": ("released under the mit license", "mit license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",
            "redistribution and use in source and binary forms"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose", "and or distribute this software"),
}
#: Standard headers and openings of full licence texts: label, text, key phrase.
HEADERS = (
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge to any person"),
    *((f"{name}-{version}.0", f"gnu {title}general public license as published by the free software foundation either version {version}",
       f"gnu {title}general public license as published by the free software foundation either version {version}")
      for name, title, version in (("gpl", "", 2), ("gpl", "", 3), ("lgpl", "lesser ", 3), ("agpl", "affero ", 3))),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007", "gnu general public license version 3"),
    ("gpl-2.0", "gnu general public license version 2 june 1991", "gnu general public license version 2"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
)
MIN_SHARE = 0.8
_WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates() -> list[tuple[str, bool, list[str], int]]:
    """(label, is a phrase, words, bit mask of the offsets that must be found)."""
    out = [(label, True, text.split(), (1 << len(text.split())) - 1) for text, label in PHRASES.values()]
    for label, text, key in [*((label, *notice) for label, notice in NOTICES.items()), *HEADERS]:
        words, must = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(must)] == must)
        out.append((label, False, words, ((1 << len(must)) - 1) << at))
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per row of ``docs``: word count, phrase places, labels and score.

    Returns ``id_col, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. Only A-Z are lower-cased; null texts count as empty and find
    nothing. Equal texts are looked up once. Repeated rows each get a row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    templates = _templates()
    vocabulary = sorted({w for t in templates for w in t[2]})
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    # lower() also changes letters beyond ASCII, but none of those becomes or leaves a licence word.
    known = "array({})".format(", ".join(f"'{w}'" for w in vocabulary))
    words = bind("w", rf"regexp_extract_all(lower(_text), r'{_WORDS}', 0)", f"""struct(cast(size(w) as long) as n_words,
        if(arrays_overlap(w, {known}), filter(transform(w, (x, i) -> if(x in ({known[6:-1]}), struct(x as word, i as place), null)), x -> x is not null),
           array()) as hits)""")
    counted = cut_lineage(rows.select("_id", F.xxhash64("_text").alias("_key"), F.length("_text").alias("_length"), F.expr(words).alias("w")), "words")
    counted = counted.select("_id", "_key", "_length", "w.n_words", F.col("w.hits").alias("_hits"))

    # Document frequencies of licence words: one row per word of the templates.
    n = counted.count()
    found = {r[0]: r[1] for r in counted.select(F.explode(F.array_distinct("_hits.word")).alias("w")).groupBy("w").count().collect()}
    idf = {w: math.log((n + 1) / (found.get(w, 0) + 1)) + 1e-3 for w in vocabulary}
    postings, anchors = [], set()
    for k, (label, phrase, own, must) in enumerate(templates):
        total, rarest = sum(idf[w] for w in own), max(range(len(own)), key=lambda i: (idf[own[i]], -i))
        anchors.add(own[rarest])
        postings += [(w, k, i, idf[w] / total, i == rarest) for i, w in enumerate(own)]
    index = F.broadcast(spark.createDataFrame(postings, "word string, template int, offset int, share double, anchor boolean"))
    names = F.broadcast(spark.createDataFrame([(k, t[0], t[1], t[3]) for k, t in enumerate(templates)],
                                              "template int, label string, phrase boolean, must long"))

    rare = F.array(*[F.lit(w) for w in sorted(anchors)])
    hits = (counted.filter(F.arrays_overlap("_hits.word", rare)).select("_key", "_length", F.explode("_hits").alias("hit"))
            .select("_key", "_length", F.col("hit.word").alias("word"), F.col("hit.place").alias("place")).distinct())
    # Hits of one template that agree on its start; copies of a text fall together.
    starts = (hits.join(index, "word").groupBy("_key", "_length", "template", (F.col("place") - F.col("offset")).alias("start"))
              .agg(F.bit_or(F.expr("shiftleft(1L, offset)")).alias("mask"), F.sum("share").alias("share"), F.max("anchor").alias("anchor"))
              .filter("anchor").join(names, "template").filter((F.col("mask").bitwiseAND(F.col("must")) == F.col("must")) & (F.col("share") >= min_share)))
    base = F.when(F.col("phrase"), F.col("start"))
    texts = starts.groupBy("_key", "_length").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base"),
        F.sort_array(F.collect_set("label")).alias("all"), F.max("share").alias("score"))
    return (counted.select("_id", "_key", "_length", "n_words").join(texts, ["_key", "_length"], "left")
            .select(F.col("_id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                    F.coalesce(F.array_join("base", ","), F.lit("")).alias("base_labels"),
                    F.coalesce(F.array_join("all", ","), F.lit("")).alias("labels"),
                    F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score")))


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence notices of every document, so that a corpus can leave out what it may not use."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
