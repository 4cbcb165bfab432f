"""Exact top-k inner products from an index ordered by impact.

Vectors are quantised to integers and stored as postings (vector, dimension,
value), grouped by the size of the value: the segments.  A search adds up
scores segment by segment from the largest values down.  After each segment
the norm of what is left bounds how much any score can still change; once
that proves that only a few vectors can be among the best k, the rest is
skipped and those few are scored exactly.  Without such a proof all segments
are added up, which gives exact scores too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callstar.session import saved
from callstar.sources.tables import read_table

SCALE = 64
K = 20
QUERY_EVERY = 20
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
# Queries whose scores are held in memory at a time.
HELD_QUERIES = 256
# Exact scoring takes over once so small a share of a block can still be among the best.
RESCORED_SHARE = 0.05


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``parts``: floor(scale * x) of each component.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
    usable = usable.where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("parts"))


def _matrix(parts: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(parts), width), np.int64)
    for row, values in zip(out, parts):
        row[:len(values)] = values
    return out


def _dealt(rows: DataFrame, block: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt evenly to as many blocks as hold about ``block`` rows each."""
    blocks = max(1, -(-rows.count() // block))
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks


def impact_index(vectors: DataFrame, block: int = BLOCK_VECTORS) -> tuple[DataFrame, int]:
    """One row per block of ``vectors`` (vec_id, parts) with its segments by falling impact, and the number of blocks.

    Segment s holds the components whose size lies in [2^s, 2^(s+1)); zeros
    are not stored.
    """
    dealt, blocks = _dealt(vectors, block, "block")
    schema = StructType.fromDDL(
        "block int, vec_ids array<bigint>, width int, segments array<struct<rows: binary, dimensions: binary, values: binary>>"
    )
    segment = pa.struct([("rows", pa.binary()), ("dimensions", pa.binary()), ("values", pa.binary())])

    def build(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        parts = table["parts"].to_pylist()
        values = _matrix(parts, max(map(len, parts)))
        rows, dimensions = np.nonzero(values)
        postings = values[rows, dimensions]
        impact = np.frexp(np.abs(postings).astype(np.float64))[1]
        segments = [
            {"rows": rows[at].astype("<i4").tobytes(), "dimensions": dimensions[at].astype("<i4").tobytes(),
             "values": postings[at].astype("<i8").tobytes()}
            for at in (np.flatnonzero(impact == level) for level in np.unique(impact)[::-1])
        ]
        return pa.table({
            "block": pa.array([key[0].as_py()], pa.int32()), "vec_ids": [table["vec_id"].to_pylist()],
            "width": pa.array([values.shape[1]], pa.int32()), "segments": pa.array([segments], pa.list_(segment)),
        })

    return saved(dealt.groupBy("block").applyInArrow(build, schema), "impact-index"), blocks


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, k: int) -> list[tuple[int, int, int]]:
    """(query_id, vec_id, score) of each query's best k in an index block, ties to the smaller vec_id.

    A row with the query's own id is no candidate.
    """
    ids = np.array(block["vec_ids"], np.int64)
    width = max(block["width"], queries.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    whole = np.zeros((len(ids), width), np.int64)
    segments = []
    for s in block["segments"]:
        rows, dimensions = np.frombuffer(s["rows"], "<i4"), np.frombuffer(s["dimensions"], "<i4")
        values = np.frombuffer(s["values"], "<i8")
        whole[rows, dimensions] = values
        segments.append((rows, dimensions, values))
    left = (whole.astype(np.float64) ** 2).sum(1)
    steps = []
    for rows, dimensions, values in segments:
        left = left - np.bincount(rows, values.astype(np.float64) ** 2, len(ids))
        steps.append((rows, dimensions, values, np.sqrt(np.maximum(left, 0))))
    found = []
    for at in range(0, len(queries), HELD_QUERIES):
        some, own = queries[at:at + HELD_QUERIES], query_ids[at:at + HELD_QUERIES]
        candidate = own[:, None] != ids
        floats = some.astype(np.float64)
        norms = np.linalg.norm(floats, axis=1)[:, None]
        scores = np.zeros((len(some), len(ids)))
        possible = candidate
        for rows, dimensions, values, rest in steps:
            segment = np.zeros((len(ids), width))
            segment[rows, dimensions] = values
            scores += floats @ segment.T
            doubt = norms * rest * (1 + 1e-9) + 1e-6 * (1 + np.abs(scores).max(initial=0) * 1e-6)
            if len(ids) > k:
                sure = np.where(candidate, scores - doubt, -np.inf)
                bar = -np.partition(-sure, k - 1, axis=1)[:, k - 1:k]
                possible = candidate & (scores + doubt >= bar)
                if possible.mean() <= RESCORED_SHARE:
                    break
        for i, query_id in enumerate(own.tolist()):
            members = np.flatnonzero(possible[i])
            exact = whole[members] @ some[i]
            best = np.lexsort((ids[members], -exact))[:k]
            found += zip([query_id] * len(best), ids[members[best]].tolist(), exact[best].tolist())
    return found


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = K, block: int = BLOCK_VECTORS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k largest inner products of each query with ``vectors``.

    Both hold vec_id and integer ``parts``; shorter vectors count as padded
    with zeros.  Ties go to the smaller vec_id; fewer than k candidates are
    all returned.  Blocks of queries meet blocks of the index, so memory does
    not grow with either table.
    """
    index, blocks = impact_index(vectors, block)
    dealt, query_blocks = _dealt(queries, BLOCK_QUERIES, "query_block")
    asked = dealt.groupBy("query_block").agg(F.collect_list(F.struct("vec_id", "parts")).alias("queries"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    index = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    met = index.join(asked, ["block", "query_block"])

    def search(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = np.array([q["vec_id"] for q in row["queries"]], np.int64)
                parts = [q["parts"] for q in row["queries"]]
                found = best_in_block(_matrix(parts, max(map(len, parts))), ids, row, k)
                columns = list(zip(*found)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = met.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one."""
    vectors = saved(quantised(read_table(spark, tables_dir, "embeddings")), "quantised")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
