"""Line de-duplication by an exact set-similarity join.

A line's tokens are its distinct five-word shingles, rarest first. Similar lines
share one of their rarest tokens (prefix filter), and can't differ much in size
(length filter) or in what follows the shared token (positional filter); the
pairs left are verified. A line goes if an earlier line of the corpus is equal or
similar to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitline.llm.bind import bind
from waitline.llm.columns import set_aside
from waitline.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75
#: No more lines than this can each be a larger share of all lines than its inverse.
FREQUENT_LINES = 10_000
#: Similar lines share this many index entries and one more for every so many tokens, or all they have in common if that is less.
#: Long lines share a few with others by chance.
SHARED_ENTRIES, TOKENS_PER_ENTRY = 2, 25

#: A line in lower case with one space between words and none around them.
_PLAIN = r"""trim(if(contains(raw, '  ') or raw rlike '[\\t-\\r]', regexp_replace(lower(raw), '[ \\t-\\r]+', ' '), lower(raw)))"""


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` (the id, or a hash of the text without one) and ``text`` of every document that has one."""
    row = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col)).alias("doc")
    return docs.filter(F.col(text_col).isNotNull()).select(row, F.col(text_col).alias("text"))


def _raw_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``place`` (line number) and ``raw`` text of every line."""
    return _texts(docs, id_col, text_col).select("doc", F.posexplode(F.split("text", "\n")).alias("place", "raw"))


def _lines_at(docs: DataFrame, places: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``place``, ``raw`` text and ``close`` of the lines that ``places`` (doc, place, close) names."""
    wanted = places.groupBy("doc").agg(F.collect_list(F.struct("close", "place")).alias("wanted"))
    picked = bind("texts", r"split(text, '\n')", "transform(wanted, w -> struct(w.close as close, w.place as place, get(texts, w.place) as raw))")
    return _texts(docs, id_col, text_col).join(wanted, "doc").select("doc", F.expr(f"inline({picked})")).filter("raw is not null")


def _shingled(lines: DataFrame, width: int) -> DataFrame:
    """Lines with words, their hash as ``line``, and ``tokens``: the hashes of their distinct shingles in order, none for short lines."""
    each = ", ".join(f"get(h, i + {k})" for k in range(width))
    shingles = bind("h", "transform(split(s, ' '), w -> xxhash64(w))",
                    f"if(size(h) < {width}, array(), transform(sequence(0, size(h) - {width}), i -> xxhash64({each})))")
    found = bind("s", _PLAIN, f"if(s = '', array(), array(struct(xxhash64(s) as line, {shingles} as shingles)))")
    return (lines.select(*[c for c in lines.columns if c != "raw"], F.expr(f"inline({found})"))
            .withColumn("tokens", F.sort_array(F.array_distinct("shingles"))).drop("shingles"))


def _common(size: str, percent: int) -> str:
    """SQL for the fewest tokens that a line of ``size`` tokens has in common with a similar one, which is no shorter than that."""
    return f"cast(ceil({size} * {percent} / 100) as int)"


def _shared(size: str, common: str) -> str:
    """SQL for the index entries that two similar lines share if both have ``size`` tokens at least, ``common`` of them in common."""
    return f"least({SHARED_ENTRIES} + cast({size} div {TOKENS_PER_ENTRY} as int), {common})"


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Lines of ``pairs`` (line, other) that are similar to the other one."""
    own = sets.select("line", "tokens")
    other = sets.select(F.col("line").alias("other"), F.col("tokens").alias("other_tokens"))
    both = F.size(F.array_intersect("tokens", "other_tokens"))
    return (pairs.join(own, "line").join(other, "other")
            .filter(100 * both >= percent * (F.size("tokens") + F.size("other_tokens") - both)).select("line").distinct())


def similar_lines(docs: DataFrame, lines: DataFrame, first: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """The distinct lines (as ``line``) that are similar to an earlier, different line.

    ``lines`` has the index entries of every line, ``first`` each distinct line's first place.
    """
    # Very frequent lines enter the index from their first place alone; at most FREQUENT_LINES lines can be that frequent.
    total = first.agg(F.sum("times")).first()[0] or 0
    frequent = F.broadcast(first.filter(F.col("times") > total / FREQUENT_LINES).select("line", F.col("first.row").alias("only")))
    entries = (lines.filter("n > 0").join(frequent, "line", "left").filter("only is null or only = row")
               .select("line", F.explode("index").alias("token")))
    same = Window.partitionBy("token")
    shared = (entries.withColumn("least", F.min("line").over(same)).withColumn("most", F.max("line").over(same))
              .filter("least < most").dropDuplicates(["token", "line"]))
    close = (shared.groupBy("line").agg(F.count("*").alias("found")).join(first, "line")
             .filter(f"found >= {_shared(_common('n', percent), _common('n', percent))}")
             .select(F.col("line").alias("close"), "first.doc", "first.place"))
    close = cut_lineage(close, "close-lines")
    sets = cut_lineage(_shingled(_lines_at(docs, close, id_col, text_col), width).filter("line = close").dropDuplicates(["line"])
                       .select("line", F.struct("doc", "place").alias("at"), F.size("tokens").alias("n"), "tokens"), "line-sets")

    # Only lines and tokens are shuffled by token; what else is known of a line comes back once for each line.
    rarest = Window.partitionBy("line").orderBy("df", "token")
    whole = rarest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sets.select("line", F.explode("tokens").alias("token"))
              .withColumn("df", F.count("*").over(Window.partitionBy("token"))).filter("df > 1")
              .select("line", "token", F.row_number().over(rarest).alias("i"), F.count("*").over(whole).alias("own")))
    # A token's position counts those that no other line has, which come first.
    posted = cut_lineage(ranked.join(sets.select("line", "at", "n"), "line").filter(f"i <= own - {_common('n', percent)} + 1")
                         .select("line", "at", "n", F.expr("n - own + i - 1").alias("pos"), "token"), "line-postings")
    fits = f"""100 * least(n, other_n) >= {percent} * greatest(n, other_n)
               and (100 + {percent}) * (1 + least(n - pos, other_n - other_pos) - 1) >= {percent} * (n + other_n)"""
    as_other = [F.col(c).alias(f"other_{c}") for c in ("at", "n", "pos")] + [F.col("line").alias("other")]

    # Most similar lines are copies of the earliest in a posting list; only lines that aren't meet the rest of the list.
    lead = posted.groupBy("token").agg(F.min(F.struct("at", "n", "pos", "line")).alias("lead")).select("token", "lead.*").select("token", *as_other)
    pairs = posted.join(lead, "token").filter(f"other_at < at and {fits}").select("line", "other").distinct()
    matched = cut_lineage(_similar(pairs, sets, percent), "line-matches")
    rest = (posted.join(matched, "line", "left_anti").join(posted.select("token", *as_other), "token")
            .filter(f"other_at < at and {fits}").select("line", "other").distinct())
    return matched.unionByName(_similar(rest, sets, percent))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc, n_lines, n_removed, removed``: for every document with words, the numbers of its lines that go.

    ``doc`` is the id, or a hash of the text for rows without one. Lines are
    numbered from 0 and come in the order of documents, then lines. Upper and
    lower case and white space make no difference. Blank lines stay.
    """
    common = _common("size(tokens)", percent)
    kept = f"size(tokens) - {common} + {_shared('size(tokens)', common)}"
    lines = cut_lineage(_shingled(_raw_lines(docs, id_col, text_col), width)
                        .select("doc", "place", "line", F.monotonically_increasing_id().alias("row"), F.size("tokens").alias("n"),
                                F.expr(f"slice(tokens, 1, {kept})").alias("index")), "lines")
    first = cut_lineage(lines.groupBy("line").agg(F.min(F.struct("doc", "place", "row")).alias("first"), F.max("n").alias("n"), F.count("*").alias("times")), "first-lines")
    similar = similar_lines(docs, lines, first, id_col, text_col, width, percent).withColumn("similar", F.lit(True))
    places = lines.select(F.struct("doc", "place").alias("at"), "line")
    judged = first.join(similar, "line", "left").select("line", F.when(F.col("similar").isNull(), F.struct("first.doc", "first.place")).alias("keeps"))
    gone = F.when(F.col("keeps").isNull() | (F.col("keeps") != F.col("at")), F.col("at.place"))
    # Rows that repeat a document's id and text count once; after the join their lines are in one place already.
    return (places.join(judged, "line").select("line", "at", gone.alias("gone")).distinct().groupBy(F.col("at.doc").alias("doc"))
            .agg(F.count("*").alias("n_lines"), F.count("gone").alias("n_removed"), F.sort_array(F.collect_list("gone")).alias("removed")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that repeat earlier ones, and without texts of which no line with words is left.

    Texts that had no words before stay as they are. All columns are kept.
    """
    docs, given = set_aside(docs)
    found = repeated_lines(docs, id_col, text_col).filter("n_removed > 0").select(F.col("doc").alias("_doc"), F.col("removed").alias("_removed"),
                                                                                  (F.col("n_removed") == F.col("n_lines")).alias("_none_left"))
    row = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    return (docs.withColumn("_doc", row).join(found, "_doc", "left").filter("_none_left is null or not _none_left")
            .withColumn(text_col, F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(left)).select(*given))


def document_line_repeats(spark, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus."""
    return repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("doc", "doc_id")
