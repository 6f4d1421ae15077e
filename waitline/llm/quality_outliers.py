"""Quality rules: fixed text rules, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics. Centre and scatter of
every language and source come from those of its texts that lie closest
together, so junk can't widen the norm that judges it: concentration steps from
several starts, of which the one with the least determinant goes on (minimum
covariance determinant). The fewer texts a source has, the more it leans on the norm
of its language, and a language on that of the corpus. Texts far out by Mahalanobis
distance fail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm.bind import bind
from waitline.session import cut_lineage

WINDOW_WORDS = 8
#: A group's own figures and those of the group above it weigh the same at so many texts.
LEANING = 200
CORE = 0.75
STEPS = 3
#: Figures of up to so many groups (some hundred bytes each) are sent to all tasks.
BROADCAST_GROUPS = 100_000
#: Share of the texts of a normal distribution that fall outside the cut-off.
TAIL = 1e-5
#: Words (or lines) of an average text that each text's rates are averaged with, so that short texts aren't outliers by chance.
PRIOR = 50
#: Least standard deviation of each statistic: smaller differences mean nothing.
LEAST_SPREAD = (0.25, 0.08, 0.08, 0.08, 0.08)


def chi_square_tail(x: float, p: int) -> float:
    """Share of a chi-square distribution with ``p`` degrees of freedom above ``x``."""
    k = 2 - p % 2
    tail = math.erfc(math.sqrt(x / 2)) if k == 1 else math.exp(-x / 2)
    for n in range(k, p, 2):
        tail += (x / 2) ** (n / 2) * math.exp(-x / 2) / math.gamma(n / 2 + 1)
    return tail


def chi_square_cutoff(tail: float, p: int) -> float:
    """The value that a share ``tail`` of the distribution lies above."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_tail(middle, p) > tail else (low, middle)
    return high


def core_correction(p: int) -> float:
    """What the scatter of a normal distribution's core is multiplied with to give that of the whole."""
    return CORE / (1 - chi_square_tail(chi_square_cutoff(1 - CORE, p), p + 2))


CUTOFF = chi_square_cutoff(TAIL, len(LEAST_SPREAD))

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """Word, symbol, line and repetition counts of every text, with ``_groups``: hashes of the corpus, of its first group column's value, of its first two and so on."""
    rows = docs.select(F.col(id_col).alias("_id"), F.array(*[F.xxhash64(F.lit(k), *group_cols[:k]) for k in range(len(group_cols) + 1)]).alias("_groups"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    each = ", ".join(f"h[i + {k}]" for k in range(WINDOW_WORDS))
    windows = f"if(size(h) >= {WINDOW_WORDS}, transform(sequence(0, size(h) - {WINDOW_WORDS}), i -> xxhash64({each})), array())"
    # Places of windows found twice or more, then the words they cover.
    twice = """sort_array(transform(filter(sequence(0, size(s) - 1), k ->
        (k > 0 and s[greatest(k - 1, 0)].h = s[k].h)
        or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = s[k].h)), k -> s[k].i))"""
    covered = f"""aggregate({bind("s", "sort_array(transform(v, (x, i) -> struct(x as h, i as i)))", twice)},
        named_struct('n', 0L, 'end', -1), (c, p) -> named_struct(
        'n', c.n + p + {WINDOW_WORDS} - greatest(p, c.end), 'end', p + {WINDOW_WORDS}), c -> c.n)"""
    repeated = bind("h", "transform(w, x -> xxhash64(x))", bind("v", windows, f"if(size(array_distinct(v)) = size(v), 0L, {covered})"))
    words = bind("w", r"array_remove(split(_text, '[ \\t-\\r]+'), '')", f"""struct(cast(size(w) as long) as n_words,
        cast(length(array_join(w, '')) as long) as word_chars, {repeated} as n_repeat_words)""")
    lines = bind("l", r"filter(split(_text, '\n'), x -> x rlike '[^ \\t-\\r]')",
                 "struct(cast(size(l) as long) as _n_lines, cast(size(l) - size(array_distinct(l)) as long) as n_dup_lines)")
    left = lambda pattern: F.length(F.regexp_replace("_text", pattern, "")).cast("long")
    counts = cut_lineage(rows.select("_id", "_groups", F.expr(words).alias("w"), F.expr(lines).alias("l"),
                                     left(r"[^#*$%&|<>]+").alias("n_symbols"), left("[^A-Z]+").alias("_capitals")), "counts")
    return counts.select("_id", "_groups", "w.*", "l.*", "n_symbols", "_capitals")


def _statistics() -> list[Column]:
    words = F.col("n_words") + PRIOR
    return [(F.col("word_chars") + 5 * PRIOR) / words, F.sqrt(F.col("n_symbols") / words), F.sqrt(F.col("_capitals") / words),
            F.sqrt(F.col("n_dup_lines") / (F.col("_n_lines") + PRIOR)), F.sqrt(F.col("n_repeat_words") / words)]


#: The determinant of the matrix ``scatter`` and minus its inverse, one pivot after the other.
_SWEPT = """aggregate(sequence(0, size(scatter) - 1), named_struct('det', 1D, 's', scatter), (a, k) -> named_struct(
    'det', a.det * a.s[k][k], 's', transform(a.s, (r, i) -> transform(r, (v, j) -> case
    when i = k and j = k then -1 / v
    when i = k or j = k then v / a.s[k][k]
    else v - a.s[i][k] * a.s[k][j] / a.s[k][k] end))))"""


def _distance(p: int) -> Column:
    """Squared Mahalanobis distance from the centre ``m`` with the swept scatter ``s``."""
    off = [F.col(f"x{i}") - F.col("m")[i] for i in range(p)]
    return -sum((off[i] * off[j] * F.col("s")[i][j] * (1 if i == j else 2) for i in range(p) for j in range(i + 1)), F.lit(0.0))


def _matrix(cell, p: int) -> Column:
    return F.array(*[F.array(*[cell(min(i, j), max(i, j)) for j in range(p)]) for i in range(p)])


def _starts(members: DataFrame, p: int, spread: tuple[float, ...]) -> DataFrame:
    """Three first guesses of each group's centre ``m`` and ``scatter``: medians with the least spreads, medians with quartile ranges, plain moments."""
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(p)]
    moments = _matrix(lambda i, j: F.covar_pop(f"x{i}", f"x{j}") + (spread[i] ** 2 if i == j else 0.0), p)
    found = members.groupBy("_group").agg(F.first("_level").alias("_level"), F.first("_above").alias("_above"), F.count("*").alias("n"), *quartiles,
                                          F.array(*[F.avg(f"x{i}") for i in range(p)]).alias("mean"), moments.alias("moments"))
    medians = F.array(*[F.col(f"q{i}")[1] for i in range(p)])
    least = _matrix(lambda i, j: F.lit(spread[i] ** 2 if i == j else 0.0), p)
    ranges = _matrix(lambda i, j: F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + spread[i] ** 2 if i == j else F.lit(0.0), p)
    guesses = [F.struct(F.lit(k).alias("start"), m.alias("m"), c.alias("scatter"))
               for k, (m, c) in enumerate([(medians, least), (medians, ranges), (F.col("mean"), F.col("moments"))])]
    return found.select("_group", "_level", "_above", "n", F.inline(F.array(*guesses)))


def _leaning(figures: DataFrame, levels: int) -> DataFrame:
    """``m`` and ``scatter`` of the last level's groups, each drawn towards the group above it."""
    above = figures.filter("_level = 0").select("_group", "m", "scatter")
    mixed = f"(a, b) -> (n * a + {LEANING} * b) / (n + {LEANING})"
    for level in range(1, levels):
        over = above.select(F.col("_group").alias("_above"), F.col("m").alias("_m"), F.col("scatter").alias("_scatter"))
        above = (figures.filter(F.col("_level") == level).join(over, "_above")
                 .select("_group", F.expr(f"zip_with(m, _m, {mixed})").alias("m"),
                         F.expr(f"zip_with(scatter, _scatter, (r, q) -> zip_with(r, q, {mixed}))").alias("scatter")))
    return above


def robust_distances(vectors: DataFrame, p: int, spread: tuple[float, ...], levels: int) -> DataFrame:
    """``vectors`` (_groups, x0..) with ``distance`` from the core of their own group, the last of ``_groups``."""
    members = vectors.select(F.posexplode("_groups").alias("_level", "_group"), "_groups", *[f"x{i}" for i in range(p)])
    members = members.withColumn("_above", F.expr("get(_groups, _level - 1)")).drop("_groups")
    figures = cut_lineage(_starts(members, p, spread), "starts")
    side = F.broadcast if figures.count() <= BROADCAST_GROUPS else lambda df: df
    xs = members.select("_group", *[f"x{i}" for i in range(p)])
    # Corrected, as the core lacks the tails; never below the least spread.
    scatter = _matrix(lambda i, j: F.covar_pop(f"x{i}", f"x{j}") * core_correction(p) + (spread[i] ** 2 if i == j else 0.0), p)
    for _ in range(STEPS):
        swept = figures.withColumn("s", F.expr(_SWEPT)["s"]).select("_group", "start", "m", "s")
        far = xs.join(side(swept), "_group").withColumn("distance", _distance(p))
        edge = far.groupBy("_group", "start").agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = xs.join(side(swept.join(edge, ["_group", "start"])), "_group").filter(_distance(p) <= F.col("edge"))
        fitted = core.groupBy("_group", "start").agg(F.array(*[F.avg(f"x{i}") for i in range(p)]).alias("m"), scatter.alias("scatter"))
        # All starts take the first step; the densest core goes on.
        best = fitted.groupBy("_group").agg(F.min_by(F.struct("start", "m", "scatter"), F.struct(F.expr(_SWEPT)["det"], "start")).alias("best"))
        figures = cut_lineage(figures.select("_group", "_level", "_above", "n").distinct().join(best, "_group")
                              .select("_group", "_level", "_above", "n", "best.*"), "core")
    norms = _leaning(figures, levels).select("_group", "m", F.expr(_SWEPT)["s"].alias("s"))
    return (vectors.withColumn("_group", F.element_at("_groups", -1)).join(side(norms), "_group")
            .withColumn("distance", _distance(p)).select(*vectors.columns, "distance"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """One row per row of ``docs``: counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the fixed rules with fewer than 20 words or with over 30 % of
    its words in repeated 8-word windows, so null and empty texts fail. ``group_cols``
    go from coarse to fine; groups of few texts lean on the group above them. Null group
    values count as a value. Repeated rows each get the same verdict; other columns are
    ignored.
    """
    counts = text_counts(docs, id_col, text_col, list(group_cols))
    vectors = counts.select("_id", "_groups", *_COUNTS, *[s.alias(f"x{i}") for i, s in enumerate(_statistics())])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (robust_distances(vectors, len(LEAST_SPREAD), LEAST_SPREAD, len(group_cols) + 1)
            .select(F.col("_id").alias(id_col), *_COUNTS, failed.alias("base_failed"),
                    (~failed & (F.col("distance") <= cutoff)).alias("kept"), F.round("distance", 6).alias("distance")))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Which documents are fit for training, by fixed rules and by the norm of their language and source."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
