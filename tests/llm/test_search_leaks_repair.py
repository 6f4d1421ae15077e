"""Lexical search, benchmark leaks and conversation repair against brute-force versions."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from waitline.llm import benchmark_leaks, ranked_search, turn_repair

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = "birch cedar delta ember fjord grove haven inlet jetty knoll larch maple Ñandú été 42".split()


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(5)
    texts = [" ".join(rng.choice(NAMES) + str(rng.randint(0, 9)) for _ in range(25)) for _ in range(5)]
    return [(k, t) for k, t in enumerate([*texts, "Cedar, ember", "", None, texts[0]])]


@pytest.fixture(scope="module")
def texts(items):
    """Made-up texts, some with passages of the test items; empty, null, repeated and very long ones."""
    rng = random.Random(6)
    out = [" ".join(rng.choice(NAMES) + str(rng.randint(0, 9)) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    for k in range(30):
        passage = items[k % 5][1].split()[k % 9:k % 9 + 8 + k % 5]
        out[k] = f"{out[k]}. «{' '.join(passage).upper() if k % 2 else '; '.join(passage)}» {out[k + 1]}"
    long = " ".join([*out[:40]] * 30)
    rows = [(k, t, "kept") for k, t in enumerate([*out, "the cedar-ember path", long, "", " ..", None, out[3]])]
    return [*rows, rows[7], (None, out[3], None)]


def test_leaks_equal_a_search_for_every_window(spark, items, texts):
    windows = {}
    for item, text in items:
        w = _words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    docs = spark.createDataFrame(texts, "doc_id long, text string, leaked string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = [tuple(r) for r in benchmark_leaks.find_leaks(docs, benchmark).collect()]
    many = [tuple(r) for r in benchmark_leaks.find_leaks(docs, benchmark, pass_windows=20).collect()]
    assert one == many and len(one) == len(texts)
    for (_, text, _), (_, _, _, leak) in zip(texts, one):
        w, hit, found = _words(text), set(), set()
        for n, i in itertools.product({len(x) for x in windows}, range(len(w))):
            if tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found |= windows[tuple(w[i:i + n])]
        assert leak.n_words == len(w) and leak["items"] == sorted(found)
        assert {i for s in leak.spans for i in range(s.first, s.last)} == hit
        for s in leak.spans:
            assert _words(text[s.start:s.end]) == w[s.first:s.last]


def test_removed_leaks_are_gone_and_clean_texts_stay(spark, items, texts):
    docs = spark.createDataFrame(texts, "leak long, text string, note string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, benchmark, leak_col="found").collect()
    share = {r.leak: sum(s.last - s.first for s in r.found.spans) / max(r.found.n_words, 1) for r in found}
    cleaned = benchmark_leaks.remove_leaks(docs, benchmark)
    assert cleaned.columns == docs.columns
    left = cleaned.collect()
    assert Counter(r.leak for r in left) == Counter(r[0] for r in texts if share[r[0]] <= 0.5)
    assert all(r.text == next(t for i, t, _ in texts if i == r.leak) for r in left if share[r.leak] == 0)
    assert not benchmark_leaks.find_leaks(cleaned, benchmark, leak_col="found").filter("size(found.spans) > 0").count()
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.remove_leaks(docs, nothing).count() == len(texts)
    assert benchmark_leaks.remove_leaks(docs.limit(0), benchmark).count() == 0


def test_packed_numbers_come_back():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 1 << b, 50) for b in (1, 7, 8, 14, 21, 28, 31)] + [[0, 127, 128, 16383, 16384]])
    data, ends = ranked_search.pack(values)
    assert (ranked_search.unpack(data) == values).all() and ends[-1] == len(data)


@pytest.mark.parametrize("shard_words, stride, pass_terms", [(10 ** 6, 4096, 10 ** 6), (700, 32, 40)])
def test_search_equals_scores_of_all_documents(spark, items, texts, scratch, shard_words, stride, pass_terms):
    counts = [(i, Counter(_words(t))) for i, t, _ in texts]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    want = []
    for item, text in items:
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in set(_words(text))}
        scored = []
        for i, c in counts:
            norm = 10 + 90 * sum(c.values()) * n // total
            score = sum(v * (10 ** 9 * c[w] // (1000 * c[w] + 8 * norm)) for w, v in weight.items())
            if score > 0:
                scored.append((-score, i is None, i))
        want += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:10])]
    docs = spark.createDataFrame(texts, "doc_id long, text string, term string")
    ranked_search.write_index(docs, f"{scratch}/index", shard_words=shard_words)
    index = spark.read.parquet(f"{scratch}/index")
    got = ranked_search.search_index(index, spark.createDataFrame(items, "item_id long, text string"), pass_terms=pass_terms, stride=stride)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_search_without_documents_or_queries_finds_nothing(spark, items, scratch):
    queries = spark.createDataFrame(items, "item_id long, text string")
    ranked_search.write_index(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert ranked_search.search_index(spark.read.schema(ranked_search.INDEX).parquet(f"{scratch}/none"), queries).count() == 0
    ranked_search.write_index(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), f"{scratch}/blank")
    blank = spark.read.parquet(f"{scratch}/blank")
    assert ranked_search.search_index(blank, queries).count() == 0
    assert ranked_search.search_index(blank, queries.limit(0)).count() == 0


def _cheapest(rows, faults):
    """(cost, edits, repaired turns), by trying every edit from the last row to the first."""
    follows, name = {"": "u", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}

    def with_inserts(best):
        for _ in range(3):
            for last, turn in follows.items():
                cost, edits, out = best[turn]
                best[last] = min(best[last], (cost + 3, "I" + edits, ((name[turn], ""), *out)), key=lambda b: b[:2])
        return best
    best = with_inserts({"": (0, "", ()), "a": (0, "", ()), "s": (99, "~", ()), "u": (99, "~", ())})
    for (role, text), fault in zip(reversed(rows), reversed(faults)):
        now = {}
        for last, turn in follows.items():
            ways = [(best[last][0] + 4, "D" + best[last][1], best[last][2])]
            more = 3 if fault == "truncated" else 0
            for edit, to, said, cost in (("R", turn, name[turn], 3), ("K", turn, role, 0), ("K", "s", role, 0)):
                fits = edit == "R" or role[:1] == to and (to != "s" or last == "")
                if fault in ("", "truncated") and fits:
                    ways.append((best[to][0] + cost + more, edit + best[to][1], ((said, text), *best[to][2])))
            now[last] = min(ways, key=lambda b: b[:2])
        best = with_inserts(now)
    return best[""]


@pytest.fixture(scope="module")
def damaged():
    """Made-up chats with missing, blank, repeated, cut and wrongly attributed turns."""
    rng = random.Random(9)
    roles, said = ["user", "assistant", "user", "assistant", "system", "tool"], ["Yes.", "No!", "Why?", "it stops", " \n", "", "Ça va."]
    return {k: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(said) + (str(rng.randint(0, 9)) + "." if rng.random() < .6 else ""))
                for _ in range(rng.randint(1, 11))] for k in range(250)}


def test_repairs_are_the_cheapest(spark, damaged, monkeypatch):
    monkeypatch.setattr(turn_repair, "CHUNK", 3)  # several chunks per conversation, as in very long ones
    rows = [(k, *r, "x") for k, turns in damaged.items() for r in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    monkeypatch.setattr(turn_repair, "CHUNK", 3)  # several chunks and files per conversation, as in very long ones
    monkeypatch.setattr(turn_repair, "MEMORY_BYTES", 10)
    small = pd.concat(turn_repair._report(iter([turn_repair._in_order(turns, "conv_id").toPandas()])))
    assert {int(r[0]): r[1:] for r in small.itertuples(index=False, name=None)} == {k: tuple(r[1:]) for k, r in got.items()}
    left = {}
    for r in sorted(turn_repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.turn)):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(got) == set(damaged)
    for k, own in damaged.items():
        own = sorted(own, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        said = [r[1:] for r in own]
        faults = ["blank" if not x.strip() else "duplicate" if (r, x) in said[:i] else "" if x.strip()[-1] in ".!?" else "truncated"
                  for i, (r, x) in enumerate(said)]
        cost, edits, out = _cheapest(said, faults)
        known = {t for t, _, _ in own if t is not None}
        assert (got[k].cost, got[k].audit) == (cost, edits)
        assert left.get(k, []) == list(out)
        assert got[k].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        assert (got[k].blank, got[k].duplicate, got[k].truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got[k].gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert got[k].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))


def test_long_and_odd_conversations(spark):
    long = [("a", k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3000)]
    odd = [(None, 0, "user", "Hi."), (None, None, None, None), ("b", 1, None, "No role.")]
    turns = spark.createDataFrame(long + odd, "conv_id string, turn int, role string, text string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns).collect()}
    assert got["a"].audit == "K" * 3000 and got["a"].cost == 0
    assert got[""].blank == 1 and got[""].audit in ("DD", "DKI") and got["b"].audit == "D"
    assert turn_repair.repair_conversations(turns).filter("conv_id = 'a'").count() == 3000
    assert turn_repair.repair_report(turns.limit(0)).count() == 0 == turn_repair.repair_conversations(turns.limit(0)).count()
