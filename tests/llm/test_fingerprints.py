"""Fingerprint groups against all pairs compared directly; all texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from callstar.llm import fingerprints


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    base = _text(rng, 400).split()
    family = []
    for _ in range(120):  # copies with a few changed words, so that links form chains
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = _text(rng, 1)
        family.append(" ".join(copy))
    return [None, "", " \t\n", "One", "one", "two words", "ÉCLAIR Éclair x", *family, *family[:9], *(_text(rng, n) for n in range(3, 60)), _text(rng, 30_000)]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block, small", [(8192, 32), (10, 32), (50, 2)])
def test_groups_equal_all_pairs(spark, monkeypatch, texts, block, small):
    monkeypatch.setattr(fingerprints, "SMALL_CELL", small)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(4)
    values = [_fingerprint(t) for t in texts]
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {tuple(r) for r in fingerprints.fingerprint_groups(docs, block=block).collect()}
    assert got == {(i, f"{v:016x}", root[i]) for i, v in enumerate(values)}
    assert len(set(root)) < len(set(values)) < len(values)


def test_close_fingerprints_share_a_cell(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(2000):
        a = int(rng.integers(0, 1 << 64, dtype=np.uint64))
        b = a
        for bit in rng.choice(64, 3, replace=False).tolist():
            b ^= 1 << bit
        rows.append(tuple(int(np.uint64(x).view(np.int64)) for x in (a, b)))
    pairs = spark.createDataFrame(rows, "a long, b long")
    cells = pairs.select(fingerprints.grid_cells(pairs.a).alias("a"), fingerprints.grid_cells(pairs.b).alias("b"))
    assert cells.where("not arrays_overlap(a, b)").count() == 0


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, "same words here"), (7, "same words here"), (None, "same words here"), (None, "nothing like it")]
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
