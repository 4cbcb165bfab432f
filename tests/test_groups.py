"""Customer phone groups against a brute-force union-find; segments against nearest centres."""

from __future__ import annotations

import numpy as np

from callstar.operators.components import connected_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_components_on_a_chain(spark):
    # A long chain and a separate pair: components are the smallest ids.
    pairs = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("x", "y")]
    edges = spark.createDataFrame(pairs, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {x: root for x, root in _union_find(pairs).items()}
