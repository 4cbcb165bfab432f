"""Near duplicates by SimHash fingerprints that differ in a few bits.

1. A fingerprint has 64 bits; each is the majority among the hashes of all
   three-word shingles of the text.
2. Documents with one fingerprint form one class.  From here on only the
   distinct fingerprints count.
3. A fingerprint is embedded as its bit counts in 32 segments of two bits.
   The Manhattan distance of two such vectors never exceeds the number of
   differing bits, so similar fingerprints lie close together.
4. Of two vectors at distance 3 or less, one half of the segments is at most
   1 apart.  Each half spans a grid of unit cells: a vector goes to its own
   cell and to those one step below it, and vectors at most 1 apart share a cell.
5. Fingerprints that meet in a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.llm.meetings import first_reached, in_meetings, whole_meetings
from callstar.llm.tables import documents
from callstar.operators.components import connected_components
from callstar.session import saved

SHINGLE_WORDS = 3
HASH_SEED = 42
DIFFERING_BITS = 3  # the grid finds distances up to 3
HALF_SEGMENTS = 16
BLOCK_FINGERPRINTS = 8192
# Cells with more fingerprints are searched one by one, smaller ones side by side.
SMALL_CELL = 32

_LANES = np.uint64(0x0101010101010101)


def bit_majorities(hashes: np.ndarray) -> int:
    """The 64 bits that more than half of the unsigned 64-bit ``hashes`` have set; 0 if there are none."""
    counts = np.zeros((8, 8), np.int64)  # by bit within a byte, then by byte
    for at in range(0, len(hashes), 255):  # so many fit in a lane of one byte
        part = hashes[at:at + 255]
        for bit in range(8):
            lanes = ((part >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64)
            counts[bit] += np.frombuffer(lanes.astype("<u8").tobytes(), np.uint8)
    majority = 2 * counts.T.ravel() > len(hashes)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def text_fingerprint(text: str | None) -> int:
    """The fingerprint of a whole text, as an unsigned integer.

    Words are runs without ASCII white space, with A-Z lower-cased.  Repeated
    shingles count each time.  A text with fewer words than a shingle has its
    whole sequence as one; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[SHINGLE_WORDS - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return bit_majorities(np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its fingerprint, as a signed bigint of the same bits."""

    def of_texts(batches):
        for batch in batches:
            found = np.array([text_fingerprint(t) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        of_texts, "doc_id bigint, fingerprint bigint")


def grid_cells(fingerprint: Column) -> Column:
    """The cells of both halves in which fingerprints up to three bits apart meet, as an array of bigint."""
    steps = F.array(*[F.lit(1 << (2 * i)).cast("bigint") for i in range(HALF_SEGMENTS)])

    def cells(half: Column) -> Column:
        evens = F.lit(0x55555555)
        # Two-bit fields that hold the number of bits set in each segment.
        counts = half.bitwiseAND(evens) + F.shiftright(half, 1).bitwiseAND(evens)
        below = F.filter(steps, lambda step: counts.bitwiseAND(step * 3) != 0)
        return F.concat(F.array(counts), F.transform(below, lambda step: counts - step))

    low, high = fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(fingerprint, 32)
    return F.concat(cells(low), F.transform(cells(high), lambda cell: cell + F.lit(1 << 32)))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of the same meeting that differ in few bits, as (a, b)."""
    for table in whole_meetings(batches):
        values = table["fingerprint"].to_numpy().view(np.uint64)  # signed numbers would lose the highest bit
        meetings = table["meeting"].to_numpy()
        starts = np.flatnonzero(np.r_[True, meetings[1:] != meetings[:-1]])
        sizes = np.diff(np.r_[starts, len(values)])
        found = []
        small = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes))
        ends = np.repeat(starts + sizes, sizes)[small]
        for step in range(1, SMALL_CELL):
            inside = small + step < ends
            small, ends = small[inside], ends[inside]
            if not len(small):
                break
            near = np.bitwise_count(values[small] ^ values[small + step]) <= DIFFERING_BITS
            found.append((values[small[near]], values[small[near] + step]))
        for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
            own = values[start:start + size]
            leader = first_reached(size, lambda i, left: np.bitwise_count(own[left] ^ own[i]) <= DIFFERING_BITS)
            found.append((own, own[leader]))
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            linked = a != b
            yield pa.RecordBatch.from_arrays([pa.array(side[linked].view(np.int64)) for side in (a, b)], names=["a", "b"])


def fingerprint_groups(docs: DataFrame, block: int = BLOCK_FINGERPRINTS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked if their fingerprints differ in at most three bits;
    component_id is the smallest doc_id that links lead to.  Texts without
    words have fingerprint 0 and are linked like any other.  Rows without a
    doc_id take part and get the component of their fingerprint, which is
    null if no row of it has one.  Repeated rows get the same answer.
    """
    stored = saved(fingerprinted(docs), "fingerprints")
    classes = saved(stored.groupBy("fingerprint").agg(F.min("doc_id").alias("leader")), "fingerprint-classes")
    met = in_meetings(
        classes.select("fingerprint", F.explode(grid_cells(F.col("fingerprint"))).alias("cell")), "cell", "fingerprint", block)
    linked = connected_components(met.select("meeting", "fingerprint").mapInArrow(_links, "a bigint, b bigint"))
    grouped = classes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    smallest = grouped.where("component is not null").groupBy("component").agg(F.min("leader").alias("_least"))
    components = grouped.join(smallest, "component", "left").select(
        "fingerprint", F.coalesce("_least", "leader").alias("component_id"))
    return stored.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return fingerprint_groups(documents(spark, tables_dir))
