"""Cut texts against a plain computation, and restored exactly; all texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from callstar.llm import fill_in_middle as fim

TEXTS = [
    None, "", "a", "é", "漢字かな交じり文" * 9000, "plain ascii " * 12_000, "mixed ß and 𝄞 " * 7000, "<P>", "holds <M> itself", "< P>",
    "ends <", "S> begins", "line\nbreaks\r\n\n", *(f"text {i} — ünïcode" for i in range(150)),
]


def _plain(doc_id, text):
    text, drawn = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, len(text), "plain", None, None
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(text), "spm", a, b - a
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(text), "psm", a, b - a


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, form string").repartition(3)


def test_cuts_equal_a_plain_computation_and_restore(docs):
    out = fim.fill_in_middle(docs).withColumn("back", fim.restored(F.col("text"), F.col("form"))).collect()
    assert len(out) == len(TEXTS) + 1
    for r in out:
        assert tuple(r)[1:6] == _plain(r["doc_id"], TEXTS[r["doc_id"]])
        assert r["back"] == (TEXTS[r["doc_id"]] or "")
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}


def test_empty_table_and_missing_ids(spark, docs):
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "without id"), (None, "without id")], "doc_id long, text string")
    assert len({tuple(r) for r in fim.fill_in_middle(rows).collect()}) == 1


@pytest.mark.parametrize("share", [0.0, 0.001, 0.3, 0.9999, 1.0])
def test_boundary_set_selects_from_every_container(share):
    member = np.random.default_rng(5).random(200_000) < share
    member[-1] = True
    places, found = np.flatnonzero(member), fim.BoundarySet(member)
    assert len(found) == len(places)
    for n in {0, len(places) // 3, len(places) // 2, len(places) - 1}:
        assert found.select(n) == places[n]


def test_containers_take_the_smallest_form():
    alternate = np.tile([True, False], 1 << 15)
    few = np.zeros(1 << 16, bool)
    few[::100] = True
    kinds = [type(fim.BoundarySet(m).containers[0]).__name__ for m in (np.ones(1 << 16, bool), few, alternate)]
    assert kinds == ["_Runs", "_Array", "_Bitmap"]


@pytest.mark.parametrize("unit", ["word", "line"])
def test_other_units_cut_between_words_and_lines(unit):
    text = "one two  drei\nvier"
    found = fim.boundaries(text.encode(), unit)
    cuts = [text[:found.select(n)] for n in range(len(found))]
    want = ["", "one ", "one two  ", "one two  drei\n", text] if unit == "word" else ["", "one two  drei\n", text]
    assert cuts == want
    with pytest.raises(ValueError):
        fim.boundaries(b"", "page")
