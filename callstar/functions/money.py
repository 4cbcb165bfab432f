"""Exact money arithmetic.

Double sums depend on the order rows meet in, which changes with partitioning;
summing a fixed-scale decimal is exact and the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,6)"


def exact_money(col: Column) -> Column:
    """A money value as a fixed-scale decimal."""
    return col.cast(MONEY_TYPE)


def money_sum(col: Column) -> Column:
    """Exact sum of non-null amounts as a double; null when there are none."""
    return F.sum(exact_money(col)).cast("double")
