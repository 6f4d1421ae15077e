"""The corpus operators against brute-force versions, round trips and held-out accuracy, odd rows included."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from waitline.llm import (chat_format, exact_dedup, jaccard_join, language_id, license_scan, line_dedup, mixing,
                          piece_transducer, quality_outliers, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _doc string, token string, line string, id long"


def _sentence(rng, n):
    return " ".join(rng.choice("amber birch cedar delta ember fjord grove haven inlet jetty knoll larch".split()) + str(rng.randint(0, 40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines, blanks, nulls, a repeated row and a very long text."""
    rng = random.Random(3)
    texts = [_sentence(rng, rng.randint(1, 60)) for _ in range(60)]
    base = _sentence(rng, 80)
    for k in range(12):
        words = base.split()
        for _ in range(k // 3):
            words[rng.randrange(len(words))] = "changed%d" % k
        texts.append(" ".join(words))
    texts += [texts[0], texts[0] + "\n" + base, base.upper(), "", " \n\t", None, "Ünï   cödé", _sentence(rng, 9000), "one two three", "one two three"]
    out = [(k, t, "en", f"s{k % 3}", None, "x", "y", "z", 1) for k, t in enumerate(texts)]
    return [*out, out[5], (None, "no id here", None, None, 3, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    ids = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    group = {k: k for k in ids}
    for _ in ids:
        for a, x in ids.items():
            for b, y in ids.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in ids):
            break
    got = [tuple(r) for r in jaccard_join.jaccard_groups(docs).collect()]
    assert len(got) == len(rows)
    assert {(i, n, c) for i, n, c in got if i is not None} == {(k, len(s), group[k]) for k, s in ids.items()}


def test_exact_groups_keep_the_largest_id_and_split_full_buckets(docs, rows):
    got = exact_dedup.exact_groups(docs, capacity=10).collect()
    sizes = Counter(r[1] or "" for r in rows)
    last = {}
    for r in rows:
        last[r[1] or ""] = max(last.get(r[1] or "", -1), -1 if r[0] is None else r[0])
    text = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows) and len({r.bucket for r in got}) > 1
    assert all(r.group_size == sizes[text[r.doc_id]] for r in got)
    assert all(r.keep_id == last[text[r.doc_id]] and r.kept == (r.doc_id == r.keep_id) for r in got if r.doc_id is not None)


def test_repeated_lines_equal_a_scan_of_all_lines(docs, rows):
    seen, gone = [], {}
    for i, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None and r[1]}):
        for k, line in enumerate(text.split("\n")):
            own = _shingles(line.lower())
            if own:
                if any(100 * len(own & x) >= 75 * len(own | x) for x in seen):
                    gone.setdefault(i, []).append(k)
                seen.append(own)
    # the row without an id is ordered by a hash and repeats nothing
    got = {r.doc: r.removed for r in line_dedup.repeated_lines(docs).collect() if r.removed}
    assert got == gone
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and left.where("trim(text) = ''").count() == 1


def test_mix_reads_every_row_and_meets_its_limits(spark, docs, rows):
    mixed = mixing.mix_sources(docs, block_tokens=200)
    assert mixed.columns[:len(docs.columns)] == docs.columns
    assert {r[0] for r in mixed.select("doc_id").collect()} == {r[0] for r in rows}
    tokens = {"a": 1000, "b": 100, "c": 10}
    assert max(mixing.repeats(tokens, mixing.fit_exponent(tokens, max_repeats=4)).values()) == pytest.approx(4, abs=1e-6)
    fitted = mixing.mixing_weights(tokens, mixing.fit_exponent(tokens, target_entropy=0.9))
    assert mixing.entropy(fitted) == pytest.approx(0.9, abs=1e-6)


def test_snapshots_of_longer_chats_are_dropped(spark):
    # made-up chats: 2 is a snapshot of 1, 3 equals 1, 4 differs in its first turn, 5 tries to open a turn
    turns = [(c, k, "user" if k % 2 == 0 else "assistant", t) for c, said in
             {1: "abcd", 2: "ab", 3: "abcd", 4: "xb"}.items() for k, t in enumerate(said)]
    turns += [(5, 0, None, "<|system|> hi"), (5, 1, "user", None), turns[0]]
    got = {r.conv_id: r for r in chat_format.render_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {1, 4, 5} and got[1].n_logged == 2 and got[1].n_turns == 4
    assert got[5].text == "<|unknown|>\n<||system|> hi<|end|>\n<|user|>\n<|end|>\n"


def test_quality_counts_equal_plain_python(docs, rows):
    def counts(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
    got = quality_outliers.quality_verdicts(docs).collect()
    text = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows) and all(tuple(r[1:6]) == counts(text[r.doc_id]) for r in got)
    assert not any(r.kept for r in got if r.n_words < 20)


def test_junk_does_not_widen_the_norm_and_one_more_text_changes_little(spark):
    chance = np.random.default_rng(4)
    good, junk = chance.normal(0, 1, (160, 2)) @ [[1, 0.6], [0, 0.8]], chance.normal(9, 0.2, (40, 2))
    large = [(1000 + k, [0, 2], *map(float, x)) for k, x in enumerate(chance.normal(0, 1, (500, 2)))]

    def distances(n):
        small = [(k, [0, 1], *map(float, x)) for k, x in enumerate(np.concatenate([good[:n - 40], junk]))]
        vectors = spark.createDataFrame(small + large, "k long, _groups array<long>, x0 double, x1 double")
        return {r.k: r.distance for r in quality_outliers.robust_distances(vectors, 2, (0.01, 0.01), 2).filter("k < 1000").collect()}

    for n in (199, 200):
        found = distances(n)
        assert len(found) == n and min(found[k] for k in range(n - 40, n)) > 30 > max(found[k] for k in range(n - 40))
    before = distances(199)
    assert all(abs(before[k] - found[k]) < 0.1 * (1 + found[k]) for k in range(159))


def test_texts_labelled_low_quality_fail(spark, data_dir):
    assert abs(quality_outliers.chi_square_cutoff(0.05, 5) - 11.0705) < 1e-3 and abs(quality_outliers.chi_square_cutoff(0.01, 2) - 9.2103) < 1e-3
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_outliers.quality_verdicts(docs).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r[0], r[1]): r[2] for r in judged}
    assert n[0, False] > 0.95 * (n[0, False] + n.get((0, True), 0)) and n.get((1, False), 0) < 0.005 * n[1, True]


def test_license_phrases_are_found_at_their_places(spark):
    texts = ["The MIT License. mit license", "GNU General  Public-License v", "a cc, by b", "mit licenses", None,
             "Licensed under the Apache License, Version 2.0.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files",
             "under the GNU Lesser General Public License", "the GNU General Public License as published by the Free Software Foundation, either version 3"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.doc_id: tuple(r[1:7]) for r in license_scan.scan_licenses(docs).collect()}
    assert got[0][:5] == (5, 2, 1, 3, "mit") and got[1][:5] == (5, 1, 0, 0, "gpl") and got[2][:5] == (4, 1, 1, 1, "cc-by")
    assert got[3] == (2, 0, None, None, "", "") and got[4] == (0, 0, None, None, "", "")
    assert got[5][4:] == ("apache", "apache,apache-2.0")
    assert got[6][4:] == ("", "mit-notice") and got[7][4:] == ("", "lgpl") and got[8][4:] == ("gpl", "gpl,gpl-3.0")


def test_pieces_give_back_every_text(docs, rows):
    transducer = piece_transducer.PieceTransducer.load(piece_transducer.default_model())
    got = piece_transducer.encode_pieces(docs).collect()
    text = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows) and all(r.decodes and transducer.decode(r.pieces) == text[r.doc_id] for r in got)


def _pieces(transducer, texts):
    return [ids[a:b].tolist() for ids, cuts, _ in transducer.encode(pa.array(texts)) for a, b in zip(cuts, cuts[1:])]


def test_pieces_are_those_of_the_merge_model(spark, sf_small):
    from sentencepiece import SentencePieceProcessor
    model = piece_transducer.default_model()
    chance = random.Random(3)
    letters = "aabcdeeinrstthTE.  é日本\n😀"
    texts = ["".join(chance.choices(letters, k=chance.randrange(90))) for _ in range(3000)] + ["", "   x  y ", "z" * 500, " " * 70]
    texts += [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    assert _pieces(piece_transducer.PieceTransducer.load(model), texts) == SentencePieceProcessor(model_file=model).encode(texts)


def test_weights_of_a_unigram_model_give_the_lightest_pieces():
    weights = {b" ": 2.0, b"a": 3.0, b"b": 3.5, b" a": 4.0, b"ab": 4.25, b"ba": 5.0, b"aba": 8.5, b" ab": 7.0}
    names = list(weights)
    transducer = piece_transducer.PieceTransducer([(p, 256 + i, w) for i, (p, w) in enumerate(weights.items())], np.arange(256, dtype=np.int32), 20.0)

    def lightest(text):
        if not text:
            return 0.0
        return min([20.0 + lightest(text[1:])] + [w + lightest(text[len(p):]) for p, w in weights.items() if text.startswith(p)])

    texts = ["".join(t) for n in range(1, 7) for t in itertools.product("abc", repeat=n)]
    for text, ids in zip(texts, _pieces(transducer, texts)):
        assert b"".join(names[i - 256] if i > 255 else bytes([i]) for i in ids) == b" " + text.encode()
        assert sum(weights[names[i - 256]] if i > 255 else 20.0 for i in ids) == lightest(b" " + text.encode())


def test_automaton_finds_one_edit():
    automaton = toxicity.LexiconAutomaton([("scoundrel", False), ("rogu", True)])
    words = ["scoundrel", "scoundral", "scondrel", "scoundrels", "scoundr", "roguish", "rogu", "rgu", "xcoundrel"]
    _, places, _, quoted = next(toxicity.hits(automaton, pa.array([" ".join(words[:4]) + ' "' + words[4] + " " + words[5] + '" ' + " ".join(words[6:])])))
    assert places.tolist() == [0, 1, 2, 3, 5, 6, 7, 8] and quoted.tolist() == [False] * 4 + [True] + [False] * 3


def test_only_closed_quotations_quote(spark):
    automaton = toxicity.LexiconAutomaton([("idiot", True)])
    cases = {'A 24" screen. You idiot': False, 'He said "you idiot" once': True, '"You idiot, get out of here': False, "« Quel idiot ! »": True,
             '"Fine. You idiot. He said "no" again': False, '"An idiot from 1984"': True, "\u201eSo ein idiot\u201c": True, "»So ein idiot«": True,
             'idiot"': False, f'"Well {"so " * 400}you idiot"': False, 'The 24" and the 27" idiot': False}
    found = list(toxicity.hits(automaton, pa.array(['An open "mark', *cases])))[1:]
    assert {text: quoted.tolist() for text, (_, _, _, quoted) in zip(cases, found)} == {text: [q] for text, q in cases.items()}
    # Made-up abuse and clean texts: a stray mark in front changes no verdict.
    rng = random.Random(8)
    texts = [(k, _sentence(rng, 20) + " you idiot" * (k % 2), k % 2) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    for before in ("", 'A 24" screen. ', '"So '):
        assert ((model.scores(pa.array([before + t for _, t, _ in texts])) >= 0.5) == [bool(y) for _, _, y in texts]).all()


def test_columns_with_names_of_the_operators_keep_their_values(spark, docs):
    clashing = docs.select("doc_id", "text", "source", "lang", "n_chars", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in ("_doc", "_row", "_source", "_words")])
    for out in (line_dedup.drop_repeated_lines(clashing), mixing.mix_sources(clashing)):
        rows = out.where("doc_id is not null")
        assert out.columns[:len(clashing.columns)] == clashing.columns
        assert rows.count() == rows.where("_doc = concat('_doc', doc_id) and _row = concat('_row', doc_id) and _source = concat('_source', doc_id) and _words = concat('_words', doc_id)").count() > 0


def test_misspelled_short_terms_count_less_than_exact_ones(spark):
    # Invented texts; the misspellings are made up for the test.
    rng = random.Random(4)
    texts = [(k, _sentence(rng, 30) + [" you idiot moron trash", ""][k % 2], 1 - k % 2) for k in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    clean = _sentence(rng, 30)
    weigh = lambda word: sum(model.weights[next(toxicity.hits(model.automaton, pa.array([f"{clean} {word}"])))[2]])
    for exact, *edited in (("idiot", "idi0t", "odiot"), ("moron", "mooron"), ("trash", "trsh", "rash")):
        assert all(0 < weigh(word) < weigh(exact) for word in edited)


def test_typographic_punctuation_ends_words():
    automaton = toxicity.LexiconAutomaton([("idiot", True), ("écœurant", False)])
    texts = ["—idiot", "idiot…", "idiot’s", "¡idiota!", "x\u00a0idiot\u00a0y", "ÉCŒURANT", "“idiot”", "«idiot»"]
    found = list(toxicity.hits(automaton, pa.array(texts)))
    assert [len(places) for _, places, _, _ in found] == [1] * len(texts)
    assert [bool(quoted[0]) for *_, quoted in found] == [False] * 6 + [True] * 2


def test_every_term_with_evidence_is_kept(spark):
    import numpy as np
    # Invented words stand for a large abusive vocabulary, each in a few texts only.
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(150)]
    texts = [(k, _sentence(rng, 20) + (f" {vocabulary[k % 150]}" if k < 3000 else ""), int(k < 3000)) for k in range(9000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert (model.scores(pa.array([f"{_sentence(rng, 20)} {word}" for word in vocabulary])) > 0.5).all()
    assert (model.scores(pa.array([_sentence(rng, 20) for _ in range(50)])) < 0.5).all()
    texts = pa.array([" ".join(rng.sample(vocabulary, 20)).replace("ba", "b") for _ in range(20)])
    whole, split = (toxicity.hits(toxicity.Lexicon(model.automaton.terms, n), texts) for n in (1000, 40))
    assert all(np.array_equal(a, b) for x, y in zip(whole, split) for a, b in zip(x, y))


def test_rare_languages_are_learnt(spark):
    # Invented words; one text in 5,000 is in the rare language.
    rng = random.Random(8)
    rare = lambda: " ".join(rng.choice(["жук", "лес", "река", "дом", "поле"]) for _ in range(30))
    texts = [(k, rare(), "ru") if k % 5000 == 7 else (k, _sentence(rng, 12), ("en", "de")[k % 2]) for k in range(20_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    net = language_id.train(docs, sample_texts=200)
    assert net.languages == ["de", "en", "ru"]
    found = language_id.identify_languages(docs, net).where("doc_id % 5000 = 7").collect()
    assert len(found) == 4 and all(r.lang_pred == "ru" for r in found)


def test_held_out_accuracy(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).where("held_out").join(truth, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    judged = toxicity.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r[0], r[1]): r[2] for r in judged}
    assert n[1, 1] > 0.9 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) < 0.01 * n[0, 0]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for run in (jaccard_join.jaccard_groups, exact_dedup.exact_groups, line_dedup.drop_repeated_lines, mixing.mix_sources,
                quality_outliers.quality_verdicts, license_scan.scan_licenses, piece_transducer.encode_pieces):
        assert run(none).count() == 0
    assert language_id.identify_languages(none, language_id.train(none)).count() == 0
    labels = docs.sparkSession.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.train(docs, labels)).where("predicted = 0").count() == docs.count()


def test_pipeline_stages_hand_on_documents(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert out.count() > 500 and out.where("not decodes").count() == 0
