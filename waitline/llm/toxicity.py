"""Toxicity scores from a learnt lexicon, matched with misspellings and weighed by context.

Terms and word stems that mark toxic texts are learnt from labelled ones. Their
trie is intersected with Levenshtein automata into table-driven automata of
bounded size, which read all words of a block of texts at once. Hits add up in windows of
neighbouring words, apart for quoted words, and a logistic model turns a text's
sums into a score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitline.llm import wordhash

SAMPLE_TOXIC = 3000
SAMPLE_CLEAN = 6000
#: Texts that a term must be found in, and the share of chosen terms that may be there by chance.
LEAST_TEXTS = 5
FALSE_TERMS = 0.01
#: Terms of one automaton; more terms are split over several.
AUTOMATON_TERMS = 400
MIN_STEM, MAX_STEM = 4, 12
#: Terms of so many letters may have one edit.
FUZZY_LETTERS = 4
#: Share of a term's own evidence that counts for its misspellings too, which a sample rarely holds.
EDITED_SHARE = 0.1
CONTEXT_WORDS = 25
#: A quotation ends within so many characters; a mark without its partner quotes nothing.
QUOTE_CHARACTERS = 600

#: Letters, marks and digits make up words, for training and matching alike.
WORD = r"[\p{L}\p{M}\p{N}]+"
QUOTES = '"\u201c\u201d\u201e\u201f\u00ab\u00bb'


@cache
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each Unicode character: its lower case, whether it belongs to words, and whether it is a quotation mark."""
    every = [chr(c) for c in range(0x20000)]
    lower = np.arange(0x110000, dtype=np.uint32)
    lower[:len(every)] = [ord(low) if len(low := c.lower()) == 1 else ord(c) for c in every]
    is_word = np.zeros(len(lower), bool)
    is_word[:len(every)] = [unicodedata.category(c)[0] in "LMN" for c in every]
    is_word[len(every):0x40000] = True  # ideographs only
    is_quote = np.zeros(len(lower), bool)
    is_quote[[ord(c) for c in QUOTES]] = True
    return lower, is_word, is_quote


def text_characters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes, and the rows' offsets in them; bytes that aren't valid give some other character."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    out = data[starts].astype(np.uint32)
    long = np.flatnonzero(out >= 0xC0)
    lead, at = out[long], starts[long]
    second, third, fourth = (data[np.minimum(at + k, len(data) - 1)].astype(np.uint32) & 0x3F for k in (1, 2, 3))
    three = (lead & 0x0F) << 12 | second << 6 | third
    out[long] = np.where(lead < 0xE0, (lead & 0x1F) << 6 | second,
                         np.where(lead < 0xF0, three, np.minimum((lead & 0x07) << 18 | second << 12 | third << 6 | fourth, 0x10FFFF)))
    return out, np.searchsorted(starts, bounds)


class LexiconAutomaton:
    """Finds words equal to a term, or to one with a single edit; open terms match as stems.

    ``output`` of a state is 2 * term + edits, or -1.
    """

    def __init__(self, terms: list[tuple[str, bool]]):
        self.terms = terms
        raw = [[ord(c) for c in t] for t, _ in terms]
        letters = sorted({b for r in raw for b in r})
        classes = np.zeros(0x110000, np.int16)
        classes[letters] = np.arange(1, len(letters) + 1)
        self.classes = classes[characters()[0]]

        fuzzy = [len(r) >= FUZZY_LETTERS for r in raw]
        # An edit of a stem's last letter would make it match as a shorter stem.
        editable = [len(r) - is_open for r, (_, is_open) in zip(raw, terms)]

        def settle(items: dict) -> frozenset:
            """With the states that leaving out a letter leads to."""
            for (t, i), e in list(items.items()):
                if e < 1 and fuzzy[t] and i < editable[t]:
                    items.setdefault((t, i + 1), 1)
            return frozenset((t, i, e) for (t, i), e in items.items())

        def step(state: frozenset, letter: int) -> frozenset:
            found: dict = {}
            def reach(t: int, i: int, e: int) -> None:
                found[t, i] = min(e, found.get((t, i), 9))
            for t, i, e in state:
                own = raw[t]
                if i == len(own) and terms[t][1]:
                    reach(t, i, e)
                if i < len(own) and own[i] == letter:
                    reach(t, i + 1, e)
                if e < 1 and fuzzy[t]:
                    if i < editable[t]:
                        reach(t, i + 1, 1)
                    reach(t, i, 1)
            return settle(found)

        start = settle({(t, 0): 0 for t in range(len(raw))})
        number, todo, table = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(letters) + 1)}
        place = {letter: k for k, letter in enumerate(letters, 1)}
        while todo:
            state = todo.pop()
            row = None
            # All letters that no term goes on with lead to the same state.
            for letter in [-1, *sorted({raw[t][i] for t, i, _ in state if i < len(raw[t])})]:
                after = step(state, letter)
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                if row is None:
                    row = [number[after]] * (len(letters) + 1)
                else:
                    row[place[letter]] = number[after]
            table[number[state]] = row
        self.table = np.array([table[k] for k in range(len(number))], np.int32)
        self.output = np.full(len(number), -1, np.int32)
        for state, k in number.items():
            ends = [(e, t) for t, i, e in state if i == len(raw[t])]
            if ends:
                self.output[k] = 2 * min(ends)[1] + min(ends)[0]

    def match(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that match, and their outputs."""
        live, at, state = np.arange(len(first)), first, np.ones(len(first), np.int32)
        found, outputs = [], []
        while len(live):
            state = self.table[state, self.classes[data[at]]]
            at = at + 1
            over = at >= last[live]
            ends = over & (self.output[state] >= 0)
            found.append(live[ends])
            outputs.append(self.output[state[ends]])
            on = ~over & (state > 0)
            live, at, state = live[on], at[on], state[on]
        found, outputs = np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.int32), *outputs])
        order = np.argsort(found, kind="stable")
        return found[order], outputs[order]


class Lexicon:
    """Any number of terms, split over automata; finds what one automaton of all terms would."""

    def __init__(self, terms: list[tuple[str, bool]], automaton_terms: int = AUTOMATON_TERMS):
        self.terms = terms
        self.automata = [(k, LexiconAutomaton(terms[k:k + automaton_terms])) for k in range(0, len(terms), automaton_terms)]

    def match(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices of the words that match, and their outputs: the first term with the fewest edits."""
        parts = [(found, outputs + 2 * k) for k, a in self.automata for found, outputs in [a.match(data, first, last)]]
        if len(parts) == 1:
            return parts[0]
        found, outputs = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((outputs, outputs % 2, found))
        found, outputs = found[order], outputs[order]
        best = np.ones(len(found), bool)
        best[1:] = found[1:] != found[:-1]
        return found[best], outputs[best]


def quotations(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every quotation in a block of texts.

    A quotation opens at a mark with no word right before it and closes at a
    matching one with no word right after it. So an inch mark opens nothing, and a
    quotation that is never closed doesn't reach the words behind it.
    """
    _, is_word, is_quote = characters()
    marks = np.flatnonzero(is_quote[part])
    row = np.searchsorted(bounds, marks, side="right")
    inside = np.concatenate([[False], is_word[part], [False]])
    opens = ~(inside[marks] & (marks != bounds[row - 1]))
    closes = ~(inside[marks + 2] & (marks + 1 != bounds[row]))
    first, last, start = [], [], None
    for mark in zip(marks.tolist(), part[marks].tolist(), row.tolist(), opens.tolist(), closes.tolist()):
        at, kind, text, may_open, may_close = mark
        if start and may_close and text == start[2] and at - start[0] <= QUOTE_CHARACTERS and (
                kind == start[1] if ord('"') in (kind, start[1]) else kind != start[1]):
            first.append(start[0])
            last.append(at)
            start = None
        elif may_open:
            start = mark
    return np.array(first, dtype=np.int64), np.array(last, dtype=np.int64)


def hits(automaton: LexiconAutomaton | Lexicon, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: number of words, places of its hits in words, their outputs, and whether they are quoted."""
    _, is_word, _ = characters()
    data, offsets = wordhash.text_bytes(column)
    for a, b in wordhash.blocks(offsets):
        part, bounds = text_characters(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        opened, closed = quotations(part, bounds)
        first, last, rows = wordhash.word_bounds(part, bounds, is_word)
        found, outputs = automaton.match(part, first, last)
        cut = np.searchsorted(found, rows)
        # Quotations don't overlap: a word is in one if it has opened but not closed before the word.
        quoted = np.searchsorted(opened, first[found]) > np.searchsorted(closed, first[found])
        for k in range(b - a):
            own = slice(cut[k], cut[k + 1])
            yield int(rows[k + 1] - rows[k]), found[own] - rows[k], outputs[own], quoted[own]


@dataclass
class ToxicityModel:
    automaton: Lexicon | None
    weights: np.ndarray
    logistic: np.ndarray

    def features(self, n_words: int, places: np.ndarray, outputs: np.ndarray, quoted: np.ndarray) -> list[float]:
        own = self.weights[outputs]
        plain = np.where(quoted, 0.0, own)
        sums = np.concatenate([[0.0], np.cumsum(plain)])
        near = sums[np.searchsorted(places, places + CONTEXT_WORDS, side="right")] - sums[np.arange(len(places))]
        total = float(plain.sum())
        return [1.0, min(float(near.max(initial=0.0)), 12.0) / 4, min(total, 20.0) / 4, min(float(own.sum()) - total, 20.0) / 4,
                min(100 * total / (n_words + 20), 20.0) / 4, float(np.log1p(n_words)) / 8]

    def scores(self, column: pa.Array) -> np.ndarray:
        if self.automaton is None:
            return np.full(len(column), 1 / (1 + np.exp(-self.logistic[0])))
        x = np.array([self.features(*h) for h in hits(self.automaton, column)]).reshape(-1, len(self.logistic))
        return 1 / (1 + np.exp(-np.clip(x @ self.logistic, -30, 30)))


def _stems(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[list[tuple[str, int, int, int, int]], int]:
    """Stems that lean to toxic texts, and the number of all stems found often enough to tell.

    Each with its toxic texts and all its texts, and those where it is a whole word.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    cut = f"explode(transform(sequence({MIN_STEM}, least(length(word), {MAX_STEM})), n -> left(word, n)))"
    stems = (
        sample.select("id", "toxic", F.explode(words).alias("word")).filter(F.length("word") >= MIN_STEM)
        .select("id", "toxic", "word", F.expr(cut).alias("stem"))
        .groupBy("id", "toxic", "stem").agg(F.max(F.col("stem") == F.col("word")).cast("int").alias("whole"))
        .groupBy("stem").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"), F.sum(F.col("whole") * F.col("toxic")).alias("w"), F.sum("whole").alias("wn"))
        .filter(F.col("n") >= LEAST_TEXTS).cache())
    leaning = stems.filter((F.col("t") >= LEAST_TEXTS) & (F.col("t") * n_clean > (F.col("n") - F.col("t")) * n_toxic))
    found = [tuple(r) for r in leaning.collect()], stems.count()
    stems.unpersist()
    return found


def choose_terms(stems: list[tuple[str, int, int, int, int]], n_tested: int, n_toxic: int, n_clean: int) -> list[tuple[str, bool]]:
    """All stems with enough evidence that no other one covers, those that tell most first; a stem is open unless it mostly stands alone.

    Enough is what keeps the share of chance finds among ``n_tested`` stems below
    ``FALSE_TERMS`` (Benjamini and Hochberg), by the Chernoff bound of the binomial tail.
    """
    known = {s: rest for s, *rest in stems}
    share = n_toxic / (n_toxic + n_clean)
    longer: dict = {}
    for s, (t, *_) in known.items():
        if s[:-1] in known and (t, s) > longer.get(s[:-1], (0, "")):
            longer[s[:-1]] = (t, s)

    def gain(t: int, n: int) -> float:
        return t * max(0.0, np.log((t + 0.5) / (n_toxic + 1)) - np.log((n - t + 0.5) / (n_clean + 1)) - 1.5)

    def chance(t: int, n: int) -> float:
        """Logarithm of the chance that so many of ``n`` texts are toxic if the stem tells nothing."""
        return -(t * np.log(t / n / share) + ((n - t) * np.log((n - t) / n / (1 - share)) if n > t else 0.0))

    ranked = sorted(chance(t, n) for t, n, *_ in known.values())
    enough = max((c for k, c in enumerate(ranked, 1) if c <= np.log(FALSE_TERMS * k / n_tested)), default=-np.inf)
    tells = lambda t, n: t >= LEAST_TEXTS and gain(t, n) > 0 and chance(t, n) <= enough

    chosen: dict[str, bool] = {}
    beginnings: set[str] = set()
    for s in sorted(known, key=lambda s: (-gain(*known[s][:2]), s)):
        if not tells(*known[s][:2]):
            continue
        while s in longer and longer[s][0] >= 0.95 * known[s][0]:
            s = longer[s][1]
        t, _, w, wn = known[s]
        if s in chosen or any(chosen.get(s[:k]) for k in range(MIN_STEM, len(s))):
            continue
        # The beginning of a chosen term counts only for where it is a word itself.
        if s not in beginnings or tells(w, wn):
            chosen[s] = s not in beginnings and w < 0.5 * t
            beginnings.update(s[:k] for k in range(MIN_STEM, len(s)))
    return list(chosen.items())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_toxic: int = SAMPLE_TOXIC, sample_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Learn terms, their weights and the logistic model from at most so many toxic and clean texts."""
    labels = labels.filter(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    order = F.xxhash64("id", F.lit(7))
    ids = labels.filter("toxic = 1").orderBy(order).limit(sample_toxic).unionByName(labels.filter("toxic = 0").orderBy(order).limit(sample_clean))
    sample = known.join(F.broadcast(ids), "id").cache()
    table = sample.select("text", "toxic").toArrow()
    y = table["toxic"].to_numpy().astype(float)
    n_toxic, n_clean = int(y.sum()), int(len(y) - y.sum())
    prior = np.log((n_toxic + 0.5) / (n_clean + 2.0))
    terms = choose_terms(*_stems(sample, n_toxic, n_clean), n_toxic, n_clean) if n_toxic and n_clean else []
    sample.unpersist()
    if not terms:
        return ToxicityModel(None, np.zeros(0), np.array([min(prior, -1.0)]))
    automaton = Lexicon(terms)
    column = table["text"].combine_chunks()
    seen = np.zeros((2 * len(terms), 2))
    for (_, _, outputs, _), label in zip(hits(automaton, column), y):
        seen[np.unique(outputs), int(label)] += 1
    seen[1::2] += EDITED_SHARE * seen[::2]
    weights = np.maximum(0.0, np.log((seen[:, 1] + 0.2) / (n_toxic + 1)) - np.log((seen[:, 0] + 0.2) / (n_clean + 1)))
    weights[1::2] = np.minimum(weights[1::2], weights[::2])
    model = ToxicityModel(automaton, weights, np.zeros(6))
    x = np.array([model.features(*h) for h in hits(automaton, column)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ model.logistic, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(6)
        model.logistic = model.logistic + np.linalg.solve(curve, x.T @ (y - p) - 0.05 * model.logistic)
    return model


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(batch.num_columns - 1)), pa.float64())
            yield pa.record_batch([*batch.columns[:-1], scores], names=[*batch.schema.names[:-1], "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   held_out: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``id_col, held_out, score, predicted``.

    Null and empty texts are scored as texts without words. Without toxic or
    clean labels to learn from, all texts get one low score. Repeated rows each
    get a row; other columns are ignored.
    """
    flag = F.lit(False) if held_out is None else held_out
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(flag, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    return (rows.mapInArrow(_score(model), "id long, held_out boolean, score double")
            .select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the ids is kept out of training to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_toxicity(docs, train(docs.filter(~held_out), labels.filter(~held_out)), held_out=held_out)
