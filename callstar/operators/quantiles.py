"""Exact quantiles by narrowing, without sorting or storing the values.

Spark's exact ``percentile`` merges every distinct value into one buffer in
a single task.  Here an approximate percentile, whose sketches merge in a
few kilobytes, names two values close below and above the wanted rank, and
exact counts prove that the rank lies between them.  Both are plain
aggregates.  They repeat on what lies between until it is small enough to
read, which one round does for some hundred million values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
MARGIN = 2 / SKETCH_ACCURACY  # distance of the two cuts from the wanted rank, as a share of the rows
READ_VALUES = 100_000  # values between the cuts that the final step reads


def _at_least(low: float | None) -> Column:
    return F.lit(True) if low is None else F.col("v") >= low


def _at_most(high: float | None) -> Column:
    return F.lit(True) if high is None else F.col("v") <= high


def _neighbours(values: DataFrame, n: int, rank: int) -> tuple[float, float]:
    """The values at zero-based ``rank`` and the one after it (the last value has itself) in ascending order.

    ``low`` and ``high`` always enclose both; ``below`` rows are smaller than
    ``low``, ``upto`` are at most ``low``, and ``between`` lie strictly between
    the two.  A cut is taken only if exact counts allow it, and at least one of
    the two always is, so a poor sketch costs time but never changes the result.
    """
    after = min(rank + 1, n - 1)
    low = high = None
    below = upto = 0
    between = n
    while between > READ_VALUES:
        inner = values
        if low is not None:
            inner = inner.where(F.col("v") > low)
        if high is not None:
            inner = inner.where(F.col("v") < high)
        shares = [max((rank - upto) / between - MARGIN, 0.0), min((after - upto) / between + MARGIN, 1.0)]
        a, b = inner.agg(F.percentile_approx("v", shares, SKETCH_ACCURACY)).first()[0]
        v = F.col("v")
        below_a, upto_a, below_b, upto_b = inner.agg(
            F.count_if(v < a), F.count_if(v <= a), F.count_if(v < b), F.count_if(v <= b)
        ).first()
        start, end = 0, between
        if upto + upto_b > after:
            high, end = b, below_b
        if upto + below_a <= rank:
            low, start = a, upto_a
            below, upto = upto + below_a, upto + upto_a
        between = max(end - start, 0)
    near = values.where(_at_least(low) & _at_most(high)).groupBy("v").count().orderBy("v").collect()
    found, seen = [], below
    for value, count in near:
        found += [value for r in (rank, after) if seen <= r < seen + count]
        seen += count
    return found[0], found[1]


def exact_quantiles(df: DataFrame, column: str, probs) -> tuple[list[float | None], int]:
    """Quantiles of the non-null values of ``column`` with linear interpolation.

    For sorted values v0..v(n-1) and probability p, with h = p(n-1), the
    result is v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]), the
    usual "linear" definition.  Returns the values (None when there are no
    values) and n.  Every step reads ``df`` again, so store it first if its
    rows are costly to compute.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    if n == 0:
        return [None] * len(probs), 0
    out = []
    for p in probs:
        h = p * (n - 1)
        a, b = _neighbours(values, n, math.floor(h))
        frac = h - math.floor(h)
        out.append(a if frac == 0 or a == b else a + frac * (b - a))
    return out, n
