"""Phrases against plain counts over all texts; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from callstar.llm import collocations


def _plain(rows, min_count, top):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found = counts.setdefault(lang, Counter())
            found.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    phrases = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(25)]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", "! ", " \x0b"]
    texts = ["".join(rng.choice(phrases + vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 90))) for _ in range(120)]
    return [(rng.choice(["aa", "aa", "bb", None, "und"]), rng.choice([t, t.upper()])) for t in texts] + [("aa", None), ("cc", ""), ("aa", "one")]


@pytest.mark.parametrize("min_count, top, block_words", [(5, 2000, 2_000_000), (12, 20, 500)])
def test_phrases_equal_plain_counts(spark, rows, min_count, top, block_words):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, rank int").repartition(3)
    got = sorted(map(tuple, collocations.collocations(docs, min_count, top=top, block_words=block_words).collect()))
    assert got == _plain(rows, min_count, top)
    assert len(got) > 20


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left = np.concatenate([rng.integers(0, 300, 200_000), rng.integers(0, 1 << 20, 5000), np.full(9, (1 << 31) - 1)])
    right = np.concatenate([rng.integers(0, 200, 200_000), rng.integers(0, 1 << 20, 5000), np.full(9, 3)])
    a, b, n = collocations.pair_counts(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    big = 4_000_000_000_000_001
    phrases = spark.createDataFrame([("x", "a b", 2, big - 1), ("x", "a", 1, big), ("x", "b", 1, big)], "lang string, phrase string, length int, n long")
    totals = spark.createDataFrame([("x", 3 * big)], "lang string, total long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: (phrases, totals))
    row = collocations.collocations(phrases).first()
    assert row["score"] == 1000 * (big - 1) * 3 * big // (big * big)


def test_no_phrases(spark):
    schema = "lang string, text string"
    for rows in ([], [("aa", None)], [("aa", "a b")]):
        assert collocations.collocations(spark.createDataFrame(rows, schema)).count() == 0


def test_languages_are_ranked_one_after_the_other(spark):
    counts = spark.createDataFrame([("aa", "x", 5), ("bb", "y", 9), ("aa", "z", 7), ("bb", "w", 1)], "lang string, phrase string, n long")
    assert [r["phrase"] for r in collocations._ranked(counts).orderBy("rank").collect()] == ["z", "x", "y", "w"]
