"""Fill-in-the-middle training texts: two cuts per document, parts reordered around markers.

A text is cut at the boundaries of its units (characters, words or lines).
The boundaries are kept as a compressed set of byte offsets: one container
for each stretch of 65,536 bytes, held as an array, a bitmap or runs,
whichever is smallest.  Cumulative cardinalities lead to the container of
the n-th boundary, and a select inside it gives its offset, so even very
long texts are cut in a few steps.

All choices hang on a hash of doc_id, so reruns and retried tasks agree.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.llm.tables import documents

CONTAINER_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

SCHEMA = "doc_id bigint, text string, n bigint, form string, prefix_chars bigint, middle_chars bigint"


class _Array(NamedTuple):
    places: np.ndarray

    def select(self, n: int) -> int:
        return int(self.places[n])


class _Runs(NamedTuple):
    starts: np.ndarray
    before: np.ndarray  # members in earlier runs

    def select(self, n: int) -> int:
        run = np.searchsorted(self.before, n, side="right") - 1
        return int(self.starts[run]) + n - int(self.before[run])


class _Bitmap(NamedTuple):
    bits: np.ndarray
    before: np.ndarray  # members in earlier 64-bit words

    def select(self, n: int) -> int:
        word = np.searchsorted(self.before, n, side="right") - 1
        members = np.flatnonzero(np.unpackbits(self.bits[word:word + 1].view(np.uint8), bitorder="little"))
        return 64 * int(word) + int(members[n - self.before[word]])


def _before(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts, dtype=np.int64) - counts


def _container(member: np.ndarray) -> _Array | _Runs | _Bitmap:
    """The smallest container for the places at which ``member`` is true."""
    edges = np.flatnonzero(np.diff(member, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = int((ends - starts).sum())
    if 4 * len(starts) <= min(2 * size, CONTAINER_BYTES // 8):
        return _Runs(starts.astype(np.uint16), _before(ends - starts))
    if 2 * size <= CONTAINER_BYTES // 8:
        return _Array(np.flatnonzero(member).astype(np.uint16))
    bits = np.packbits(np.pad(member, (0, -len(member) % 64)), bitorder="little").view(np.uint64)
    return _Bitmap(bits, _before(np.bitwise_count(bits)))


class BoundarySet:
    """Byte offsets in ascending order, given as a mask over all offsets."""

    def __init__(self, member: np.ndarray):
        stretches = [member[at:at + CONTAINER_BYTES] for at in range(0, len(member), CONTAINER_BYTES)]
        self.containers = [_container(stretch) for stretch in stretches]
        self._ends = np.cumsum([np.count_nonzero(stretch) for stretch in stretches])

    def __len__(self) -> int:
        return int(self._ends[-1])

    def select(self, n: int) -> int:
        """The n-th offset, counted from 0."""
        at = int(np.searchsorted(self._ends, n, side="right"))
        return at * CONTAINER_BYTES + self.containers[at].select(n - (int(self._ends[at - 1]) if at else 0))


def boundaries(data: bytes, unit: str = "character") -> BoundarySet:
    """Where the units of a UTF-8 text begin, and its end.

    Units are each ``character``; each ``word`` with the white space after
    it; or each ``line`` with its line feed.  The first unit begins with the text.
    """
    codes = np.frombuffer(data, np.uint8)
    member = np.ones(len(codes) + 1, bool)
    if unit == "character":
        member[:-1] = (codes & 0xC0) != 0x80
    elif unit == "word":
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        member[1:-1] = space[:-1] & ~space[1:]
    elif unit == "line":
        member[1:-1] = codes[:-1] == 10
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return BoundarySet(member)


class _Choice(NamedTuple):
    first: int
    second: int
    plain: bool
    suffix_first: bool


def _choice(doc_id: int | None, seed: int, units: int) -> _Choice:
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(drawn[i:i + 4]) for i in range(0, 16, 4))
    first, second = sorted((h1 % (units + 1), h2 % (units + 1)))
    return _Choice(first, second, h3 % 100 >= 100 - PLAIN_PERCENT, h4 % 100 < SUFFIX_FIRST_PERCENT)


def rearranged(doc_id: int | None, text: str | None, seed: int = 1, unit: str = "character") -> tuple:
    """(text, n, form, prefix_chars, middle_chars) of one document; see ``fill_in_middle``."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    found = boundaries(data, unit)
    units = len(found) - 1
    choice = _choice(doc_id, seed, units)
    if not text or choice.plain or any(marker in text for marker in MARKERS):
        return text, units, "plain", None, None
    a, b = found.select(choice.first), found.select(choice.second)
    prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
    if choice.suffix_first:
        form, out = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, out = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return out, units, form, len(prefix), len(middle)


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character") -> DataFrame:
    """Per document: doc_id, the training text, its number of units n, form, prefix_chars and middle_chars.

    Form psm puts prefix, suffix and middle behind their markers in that
    order, spm puts the suffix first.  A tenth of the texts, empty ones and
    those that hold a marker themselves stay plain, without cuts.  Null text
    counts as empty; repeated rows are cut alike, as are all rows without a
    doc_id.  Other columns of ``docs`` are left out.
    """

    def rearrange(batches):
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            columns = list(zip(*[rearranged(i, t, seed, unit) for i, t in zip(ids, texts)])) or [[]] * 5
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(rearrange, SCHEMA)


def restored(text: Column, form: Column) -> Column:
    """The document that a training text was made from."""
    parts = F.split(text, "|".join(MARKERS))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(text)
    )


def fill_in_middle_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every document, with checksums of its training text and of the document restored from it."""
    out = fill_in_middle(documents(spark, tables_dir))
    return out.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("text"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
