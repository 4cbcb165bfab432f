"""Comparing the members of groups of any size, a bounded number at a time.

Rows that share a key are to be compared with each other.  A key with many
rows is dealt into blocks, and each two blocks meet in a task of their own,
so no group passes through one task.  A meeting hands on links that connect
its members, not every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callstar.session import saved


def in_meetings(rows: DataFrame, key: str, member: str, block: int, weight: Column | None = None) -> DataFrame:
    """``rows`` with a ``meeting`` (bigint) in which each two rows of one ``key`` come together.

    A key with up to ``block`` rows has one meeting.  A larger one is dealt
    into blocks by a hash of ``member``, and each two blocks have a meeting.
    Where rows differ much in size, ``weight`` says for how many one counts.
    Rows come sorted by meeting, each meeting in one partition.
    """
    total = F.count("*") if weight is None else F.sum(weight)
    # Counted before the shuffle; there is at most one large key for every ``block`` rows.
    large = saved(
        rows.groupBy(key).agg(total.alias("_rows")).where(F.col("_rows") > block)
        .select(key, F.ceil(F.col("_rows") / block).alias("_blocks")),
        "large-keys",
    )
    dealt = rows.join(large, key, "left").withColumn("_own", F.pmod(F.xxhash64(member), "_blocks"))
    others = F.when(F.col("_blocks").isNull(), F.array(F.lit(None).cast("bigint"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1), F.col("_own"))
    )
    met = dealt.withColumn("_other", F.explode(others))
    meeting = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return met.select(meeting.alias("meeting"), *rows.columns).repartition("meeting").sortWithinPartitions("meeting")


def whole_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches again, cut so that no meeting spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column("meeting").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))  # where its last meeting begins
        if last or (held and held[-1].column("meeting")[0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held, batch = [], batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def first_reached(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` members the first member it is linked with, directly or through others.

    ``linked(i, others)`` tells which others member i is linked with; each
    member is only compared with those not reached yet.
    """
    leader = np.full(n, -1)
    left = np.arange(n)
    for first in range(n):
        if leader[first] >= 0:
            continue
        leader[first], waiting = first, [first]
        left = left[left != first]
        while waiting and len(left):
            near = linked(waiting.pop(), left)
            found = left[near]
            if len(found):
                leader[found] = first
                left = left[~near]
                waiting.extend(found.tolist())
    return leader
