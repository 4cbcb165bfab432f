"""Text operators against brute force, round trips and held-out labels, on small rows built here.

Every text, address, number and credential below is made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callstar.llm import (
    chat_snapshots,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_ranking,
    quality_rules,
    token_store,
    url_filter,
    vector_search,
)
from callstar.llm.tokens import TextEncoder, default_tokenizer_file

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `_doc` int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = _words(rng, 200).split()
    near = base[:150] + ["changed"] + base[151:]
    return [
        None, "", "  \n\t ", "one", "One", "x" * 30_000, _words(rng, 20_000), " ".join(base), " ".join(base), " ".join(near),
        "the same line again\n" * 40, "Call +1 (415) 555-0100 or mail a.b@mail.example.com.", "10.0.0.1, 999.1.1.1 and 4111 1111 1111 1111",
        *(_words(rng, n) for n in range(50, 80)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd documents with nulls, ties, very long texts and columns whose names clash with results."""
    rows = [(i, t, None, [None, "a", "b"][i % 3], len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA).repartition(4)


def test_encoder_equals_the_tokenizer(texts):
    encoder = TextEncoder(default_tokenizer_file(), max_pieces=50)
    odd = ["a  b \n c", "a\nb, c. 'tis the'll\n\ny", "é., x., ,", "don't \t stop\x1c z", "a <|endoftext|> b", "\x85a b\x85 c", "ß ŋ漢字 x²", "a### b!!\nC.$$$ d'.'s e-- f-g (h) i.' 'j '' k.'s l>", "x\nY\n\nz!\nä?? <|endoftext|>. end<|endoftext|>"]
    for text in [*texts, *odd]:
        want = encoder._tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_grammar_round_trip_and_random_access(spark, docs, texts, tmp_out):
    path = os.path.join(tmp_out, "store")
    token_store.write_token_store(docs, path, default_tokenizer_file())
    stored = token_store.read_token_store(spark, path)
    encoder, got = TextEncoder(default_tokenizer_file()), {}
    for row in stored.collect():
        block = token_store.Block(row.asDict(recursive=True))
        for at, doc_id in enumerate(block.doc_ids):
            got[doc_id] = block.ids(at)
            assert block.ids(at, 3, 9).tolist() == got[doc_id][3:9].tolist()
    for i, text in enumerate(texts):
        assert got[i].astype("<u4").tobytes() == encoder.encode(text) + token_store.END_OF_TEXT
    starts = [(r["start"], r["n_tokens"]) for r in token_store.stored_documents(stored).orderBy("doc_id").collect()]
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_grammar_shrinks_runs_and_repeats():
    ids = np.array(([5, 6, 7, 8] * 500 + [9] * 2000 + [0]) * 2, np.uint32)
    grammar = token_store.compress(ids, np.array([4001, 4001]))
    assert len(grammar.symbols) < len(ids) / 20
    assert (token_store.expand(grammar.symbols, grammar.first_rule, grammar.rules, grammar.rule_lengths) == ids).all()


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(6)
    phrases = rng.integers(1, 3000, (4000, 6))
    ids = np.concatenate([phrases[np.minimum(rng.zipf(1.3, 40_000), 4000) - 1].ravel(), rng.integers(1, 3000, 200_000), [0]])
    grammar = token_store.compress(ids.astype(np.uint32), np.array([len(ids)]))
    assert (token_store.expand(grammar.symbols, grammar.first_rule, grammar.rules, grammar.rule_lengths) == ids).all()
    left = Counter(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist()))
    assert max(n for (a, b), n in left.items() if a != b) < token_store.MIN_USES


def test_ranking_separates_held_out_documents():
    rng = random.Random(1)
    good = [_words(rng, rng.randint(30, 300)) for _ in range(300)]
    poor = [" ".join([w] * 9) + " ### $$$ " * 9 for w in _words(rng, 100).split()]
    x = np.array([quality_ranking.text_features(t) for t in good + poor])
    label = np.arange(len(x)) < len(good)
    fit = np.arange(len(x)) % 2 == 0
    model = quality_ranking.fit_ranking(x[fit], label[fit], poor_share=0.25)
    score = model.score(x[~fit])
    assert ((score >= quality_ranking.CUT_SCORE) == label[~fit]).mean() > 0.97
    assert np.isfinite(model.score(np.array([quality_ranking.text_features(t) for t in (None, "", "\n")]))).all()
    alone = quality_ranking.fit_ranking(x[:5], label[:5], 0.0)
    assert (alone.score(x) >= quality_ranking.CUT_SCORE).all()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.13, (700, 16)).round(3).tolist()
    values[5] = values[4]  # a tie
    rows = [(i, v) for i, v in enumerate(values)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [0.0] * 16)]
    vectors = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    got = vector_search.exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7, block=150)
    ids = np.array([r["vec_id"] for r in vectors.orderBy("vec_id").collect()])
    parts = np.array([r["parts"] for r in vectors.orderBy("vec_id").collect()])
    vectors.unpersist()
    want = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = parts @ parts[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
        want += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert 900 not in ids and 901 not in ids and 902 not in ids


def test_personal_data_spans_and_masks(spark, docs):
    text = "a@b.example, +44 20 7946 0958 x 1.2.3.4.5 card 4111-1111-1111-1111 IBAN GB82 WEST 1234 5698 7654 32 ssn 078-05-1120"
    kinds = [s.kind for s in personal_data.find_spans(text)]
    assert kinds == ["email", "phone", "ip", "card", "iban", "national_id"]
    assert "078-05-1120" in personal_data.masked("part 078-05-1120")  # no word nearby says what it is
    # Long runs take linear time.
    for run in ("0" * 300_000, "a" * 300_000, "+1" * 100_000, "1." * 100_000, "a@" * 100_000):
        personal_data.find_spans(run)
    out = personal_data.mask_personal_data(docs)
    assert out.schema == docs.schema and out.count() == docs.count()
    rows = {r["doc_id"]: r for r in out.collect()}
    assert rows[11]["text"] == "Call <phone> or mail <email>." and rows[11]["n_chars"] == 29
    assert rows[0]["text"] is None


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, _words(rng, rng.randint(1, 90)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, "empty")], "doc_id long, text string, source string").repartition(3)
    sizes = mixing._sizes(docs)
    plan = mixing.budgets(sizes)
    taken = {r["source"]: r["t"] for r in mixing.with_copies(sizes, plan).groupBy("source").agg(
        F.sum(F.col("size") * F.col("_copies")).alias("t")).collect()}
    assert sum(b.target for b in plan) == pytest.approx(1.5 * sum(b.source_size for b in plan))
    for budget in plan:
        assert abs(taken[budget.source] - budget.target) <= 0.01 * budget.target + 1
    copies = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert max(copies.values()) == 2
    assert mixing.target_sizes({"a": 100, "b": 100, None: 10}) == {"a": 200.0, None: 20.0, "b": 95.0}


@pytest.mark.parametrize("at_once", [512, 2, 1])
def test_mix_fills_past_long_documents(spark, monkeypatch, at_once):
    monkeypatch.setattr(mixing, "SETTLED_DOCUMENTS", at_once)
    lengths = [900, 3, 5, 400, 8, 250, 1, 120, 30, 60, 0]
    rows = [(100 * s + i, "w " * n, f"s{s}") for s in range(12) for i, n in enumerate(lengths)]
    sizes = mixing._sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = {b.source: b for b in mixing.budgets(sizes)}
    given = {}
    for r in mixing.with_copies(sizes, list(plan.values())).orderBy("hash").collect():
        given.setdefault(r["source"], []).append((r["size"], r["_copies"] - plan[r["source"]].copies))
    for source, budget in plan.items():
        room = left = int(budget.target - budget.copies * budget.source_size)
        fits, up_to_long = [], None
        for size, _ in given[source]:  # in hash order
            if size > left and up_to_long is None:
                up_to_long = (size - left, [*fits, size])
            fits += [size] if 0 < size <= left else []
            left -= size if size <= left else 0
        want = up_to_long[1] if up_to_long and up_to_long[0] < left else fits
        assert [size for size, more in given[source] if more] == (want if room else [])


def _turn(conv, texts):
    return [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)]


def test_chats_keep_the_longest_snapshot(spark):
    rows = [*_turn(1, "ab"), *_turn(2, "abc"), *_turn(3, "abc"), *_turn(4, "abd"), *_turn(5, "b"), *_turn(6, ["a", None]), (None, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_snapshots.render_maximal(turns).collect()}
    assert {k: (r["n_turns"], r["n_copies"]) for k, r in got.items()} == {2: (3, 2), 4: (3, 1), 5: (1, 1), 6: (2, 1)}
    assert got[4]["text"] == "<|user|>\na\n<|assistant|>\nb\n<|user|>\nd\n"
    assert chat_snapshots.render_maximal(turns.limit(0)).count() == 0


@pytest.mark.parametrize("url, verdict", [
    (None, ("", "", None, "allow")),
    ("no address", ("", "", None, "allow")),
    ("HTTP://Shop.Example.NET/en/1?x#y", ("shop.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://shop.example.net/de/", ("shop.example.net", "/de/", "net/", "block")),
    ("http://a.test?q=/x", ("a.test", "", None, "allow")),
    ("http://best-casino.test/", ("best-casino.test", "/", None, "block")),
    ("http://casinos.test/free", ("casinos.test", "/free", None, "allow")),
    ("http://free.test/free/free", ("free.test", "/free/free", None, "allow")),
    ("http://free-bets.test/", ("free-bets.test", "/", None, "block")),
])
def test_url_verdicts(url, verdict):
    assert url_filter.UrlFilter().judge(url) == verdict


def test_rule_counts_equal_brute_force(docs, texts):
    for r in quality_rules.measured(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.strip()]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_poor_hosts_fall_with_their_documents(spark):
    rows = [(h, i < bad) for h, n, bad in [("good", 400, 4), ("poor", 400, 390), ("new", 2, 2), (None, 5, 1)] + [(f"h{i}", 50, 1) for i in range(20)]
            for i in range(n)]
    judged = spark.createDataFrame(rows, "source string, rules_failed boolean")
    kept = {r["source"]: r["n"] for r in quality_rules.with_verdicts(judged).where("kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert "poor" not in kept and kept["good"] == 396 and kept[None] == 4
    assert quality_rules.with_verdicts(judged.limit(0)).count() == 0


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


@pytest.mark.parametrize("block", [2000, 7])
def test_near_duplicates_equal_brute_force(spark, texts, block):
    rng = random.Random(5)
    base = _words(rng, 120).split()
    family = []
    for _ in range(60):  # copies with up to a few changed words, so that links form chains
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(120)] = _words(rng, 1)
        family.append(" ".join(copy))
    everything = [*texts, *family, *family[:5]]
    docs = spark.createDataFrame(list(enumerate(everything)), "doc_id long, text string").repartition(4)
    sets = [_shingles(t, 4) for t in everything]
    parent = list(range(len(sets)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = near_duplicates.near_duplicate_components(docs, shingle_words=4, block=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def test_packing_fills_sequences(spark, docs):
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 101, 800), rng.integers(26, 45, 300), np.array([100, 100]), np.array([], int)):
        bins = packing.pack(lengths, 100)
        assert np.bincount(bins, lengths, 1).max(initial=0) <= 100
        assert len(set(bins)) <= len(set(packing.best_fit(lengths, 100).tolist()))
    # Two to five pieces a sequence, where best fit leaves gaps that exchanges close.
    thirds = np.random.default_rng(2).integers(300, 900, 400)
    assert len(set(packing.pack(thirds, 2048))) < len(set(packing.best_fit(thirds, 2048).tolist()))
    rows = packing.pack_documents(docs, capacity=64).collect()
    place = {}
    for r in rows:
        place.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in place.values():
        ends = 0
        for offset, length in sorted(held):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert len(place) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    assert quality_rules.good_documents(none).count() == 0
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert personal_data.mask_personal_data(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert packing.pack_documents(none).count() == 0


def test_filters_return_their_input_columns(docs):
    for stage in (quality_rules.good_documents, near_duplicates.without_near_duplicates, mixing.mixed_documents):
        out = stage(docs)
        assert out.columns == docs.columns and 0 < out.count()
