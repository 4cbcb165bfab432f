"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

1. Each document's shingle set becomes registers: minima of many hash
   functions on an exponential scale.  Two sets agree in a register about as
   often as they share a shingle, and equal sets agree in all of them.
2. Documents with equal sets form one class, led by the smallest doc_id.
   From here on only leaders count.
3. Registers are cut into bands.  Leaders that agree in a whole band meet in
   a bucket, where their similarity is estimated from all registers by
   maximum likelihood.  Those that may be similar enough join a family.
4. Inside each family, similarities are computed on the full sets, and the
   documents that are similar enough, directly or through others, get the
   smallest doc_id among them as component.

A similarity of exactly 0.8 is missed by all 36 bands once in two million
cases, a higher one less often.  No step lists the pairs of a group: buckets
and families hand on one link per document, and one that exceeds
``BLOCK_DOCUMENTS`` is dealt into blocks that meet two at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.llm.meetings import first_reached, in_meetings
from callstar.llm.shingles import shingle_hasher
from callstar.llm.tables import documents
from callstar.operators.components import connected_components
from callstar.session import saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

BANDS, BAND_REGISTERS = 36, 5
REGISTERS = BANDS * BAND_REGISTERS
# Registers hold floor(1 - log(minimum) / log(BASE)), cut off at 0 and 65,535.
BASE = 1.001
# Estimates this many standard errors below the wanted similarity are still confirmed on full sets.
ERRORS_ALLOWED = 5
BLOCK_DOCUMENTS = 2000
# A long document counts once more for each so many shingles, so a block of full sets holds about 64 MB.
COUNTED_SHINGLES = 4000

_draws = np.random.default_rng(20240229)
_FACTORS = _draws.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
_SHIFTS = _draws.integers(0, 1 << 32, REGISTERS, np.uint32)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set of 64-bit hashes, as unsigned 16-bit integers.

    Registers of a union are the larger of both sets' registers.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 256):
        np.minimum(least, (short[at:at + 256, None] * _FACTORS + _SHIFTS).min(0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 32768, 0, 65535).astype("<u2")


def estimated_similarity(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum likelihood estimates of the Jaccard similarity of one set with each of ``others``.

    For sets of known sizes with shares u and v of their sum, a register is
    equal with probability J, larger in the first with u - vJ and larger in
    the other with v - uJ.  Setting the derivative of the likelihood of the
    three counts to zero gives a quadratic equation in J.
    """
    equal = (others == one).sum(1)
    first = (others < one).sum(1)
    other = REGISTERS - equal - first
    u = size / (size + sizes)
    v = 1 - u
    a, c = u * v * REGISTERS, u * v * equal
    b = equal * (u * u + v * v) + first * v * v + other * u * u
    return (b - np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / (2 * a)


def _least_estimate(percent: int) -> float:
    wanted = percent / 100
    return wanted - ERRORS_ALLOWED * float(np.sqrt(wanted * (1 - wanted) / REGISTERS))


def _company(rows: DataFrame, key: str, block: int, weight: Column | None = None) -> DataFrame:
    """leader and meeting of the ``rows`` that meet another one of their ``key``; no meeting is larger than two blocks."""
    met = in_meetings(rows, key, "leader", block, weight)
    return met.withColumn("_rows", F.count("*").over(Window.partitionBy("meeting"))).where("_rows > 1").select("leader", "meeting")


def _meetings(batches) -> Iterator[pa.Table]:
    """One table per run of equal ``meeting`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column("meeting").to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(starts, starts[1:]):
            if held and held[-1].column("meeting")[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _links(tables: Iterator[pa.Table], links_of: Callable[[list], np.ndarray], column: str) -> Iterator[pa.RecordBatch]:
    """A link from each member of a meeting to the first one it reaches, as (a, b)."""
    for table in tables:
        leaders, at = np.unique(table["leader"].to_numpy(), return_index=True)
        values = table[column].to_pylist()
        first = links_of([values[i] for i in at])
        moved = first != np.arange(len(leaders))
        yield pa.RecordBatch.from_arrays([pa.array(leaders[moved]), pa.array(leaders[first[moved]])], names=["a", "b"])


def _likely_links(percent: int) -> Callable[[list], np.ndarray]:
    least = _least_estimate(percent)

    def links(sketches: list) -> np.ndarray:
        sizes = np.array([s["n_shingles"] for s in sketches], np.float64)
        values = np.frombuffer(b"".join([s["registers"] for s in sketches]), "<u2").reshape(-1, REGISTERS)
        return first_reached(len(sizes), lambda i, left: estimated_similarity(values[i], sizes[i], values[left], sizes[left]) >= least)

    return links


def _confirmed_links(percent: int) -> Callable[[list], np.ndarray]:
    least = _least_estimate(percent)

    def links(stored: list) -> np.ndarray:
        sets = [np.frombuffer(s, "<u8") for s in stored]
        sizes = np.array([len(s) for s in sets])
        values = np.stack([registers(s) for s in sets])

        def linked(i: int, left: np.ndarray) -> np.ndarray:
            found = np.zeros(len(left), bool)
            likely = estimated_similarity(values[i], sizes[i], values[left], sizes[left]) >= least
            for at in np.flatnonzero(likely):
                j = left[at]
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                found[at] = 100 * common >= percent * (sizes[i] + sizes[j] - common)
            return found

        return first_reached(len(sets), linked)

    return links


def sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit digest of its set and its registers (null for an empty set)."""

    def sketch(batches):
        hasher = shingle_hasher(shingle_words)
        for batch in batches:
            counts, digests, sketches = [], [], []
            for text in batch.column("text").to_pylist():
                found = hasher.shingles(text)
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(registers(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "registers"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, registers binary"
    )


def _families(classes: DataFrame, percent: int, block: int) -> DataFrame:
    """leader and family of the class leaders that may be similar enough to another one."""
    size = 2 * BAND_REGISTERS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * size + 1, F.lit(size)))
    )
    met = _company(classes.select("leader", F.explode(bands).alias("band")), "band", block)
    sketches = classes.select("leader", F.struct("n_shingles", "registers").alias("sketch"))
    rows = met.join(sketches, "leader").repartition("meeting").sortWithinPartitions("meeting")
    links = _likely_links(percent)
    likely = rows.mapInArrow(lambda batches: _links(_meetings(batches), links, "sketch"), "a bigint, b bigint")
    return connected_components(likely).select(F.col("node").alias("leader"), F.col("component").alias("family"))


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                              block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets share at least ``percent`` of
    their union; component_id is the smallest doc_id that links lead to, and
    kept marks that document.  A text without words is linked with nothing.
    doc_id is expected to be unique; rows that share one get the same
    verdict.  Rows without a doc_id stay by themselves.
    """
    sketches = saved(sketched(docs, shingle_words), "sketches")
    filled = sketches.where(F.col("digest").isNotNull() & F.col("doc_id").isNotNull())
    classes = saved(filled.groupBy("digest").agg(
        F.min("doc_id").alias("leader"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
    ), "sketch-classes")
    # Stored, so that Spark knows how many there are and chooses the join with the texts by it.
    families = saved(_families(classes, percent, block), "families")

    def sets(batches):
        hasher = shingle_hasher(shingle_words)
        for batch in batches:
            found = [hasher.shingles(t).astype("<u8").tobytes() for t in batch.column("text").to_pylist()]
            sizes = pa.array([len(s) // 8 for s in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader"), batch.column("family"), sizes, pa.array(found, pa.binary())],
                names=["leader", "family", "n_shingles", "shingles"],
            )

    texts = docs.select(F.col("doc_id").alias("leader"), "text").join(families, "leader")
    members = saved(texts.select("leader", "family", "text").mapInArrow(
        sets, "leader bigint, family bigint, n_shingles bigint, shingles binary"), "family-sets")
    weight = 1 + F.floor(F.col("n_shingles") / COUNTED_SHINGLES)
    met = _company(members.select("leader", "family", "n_shingles"), "family", block, weight)
    rows = met.join(members.select("leader", "shingles"), "leader").repartition("meeting").sortWithinPartitions("meeting")
    links = _confirmed_links(percent)
    confirmed = rows.mapInArrow(lambda batches: _links(_meetings(batches), links, "shingles"), "a bigint, b bigint")
    linked = connected_components(confirmed).select(F.col("node").alias("leader"), "component")

    component = classes.select("digest", "leader").join(linked, "leader", "left").select(
        "digest", F.coalesce("component", "leader").alias("_component")
    )
    out = sketches.select("doc_id", "n_shingles", "digest").join(component, "digest", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near duplicates, unchanged."""
    dropped = near_duplicate_components(docs, **settings).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_duplicate_components(documents(spark, tables_dir), shingle_words=4)
