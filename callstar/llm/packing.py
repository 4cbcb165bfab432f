"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and one shorter
piece; everything else stays whole.  Pieces are placed best fit first.  Then
a local search works on the bins that are still underfull: it moves pieces
into fuller bins, or exchanges one piece for one or for two, so that the sum
of squared fills grows until the emptiest bin has nothing left.

Only lengths are moved between machines.  They are dealt into groups of
bounded size that are packed independently; a group ends with at most a few
underfull sequences among thousands.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from callstar.llm.tables import documents
from callstar.llm.tokens import default_tokenizer_file, text_encoder
from callstar.session import saved

SEQUENCE_TOKENS = 2048
END_OF_TEXT = (0).to_bytes(4, "little")
# Pieces packed together by one task; a row is a few numbers.
GROUP_PIECES = 10_000


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each length: longest first, each into the fullest bin with room for it."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r tokens of room
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, used = capacity, used, used + 1
        bins[i] = bin_
        if room > size:
            with_room[room - size].append(bin_)
            rooms |= 1 << (room - size)
    return bins


def _exchange(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, capacity: int, item: int) -> bool:
    """Make the bin of ``item`` emptier by one exchange with a bin at least as full; False if none fits.

    The moves tried are, in this order: the item alone, the item for one
    other, the item for two others of one bin (any piece with the smallest
    other piece of its bin).  The one that fills its bin best is made.
    """
    size, home = int(lengths[item]), int(bins[item])
    room = capacity - fill
    others = (fill >= fill[home]) & (fill > 0)
    others[home] = False
    fits = np.flatnonzero(others & (room >= size))
    if len(fits):
        to = fits[np.argmin(room[fits])]
        back: list[int] = []
    else:
        at = np.flatnonzero(others[bins])
        if not len(at):
            return False
        gain = size - lengths[at]
        fits = np.flatnonzero((gain > 0) & (gain <= room[bins[at]]))
        if len(fits):
            best = at[fits[np.argmax(gain[fits])]]
            back = [best]
        else:
            order = at[np.lexsort((lengths[at], bins[at]))]
            first = np.r_[True, bins[order][1:] != bins[order][:-1]]
            smallest = order[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
            gain = np.where(first, 0, size - lengths[order] - lengths[smallest])
            fits = np.flatnonzero((gain > 0) & (gain <= room[bins[order]]))
            if not len(fits):
                return False
            best = fits[np.argmax(gain[fits])]
            back = [order[best], smallest[best]]
        to = bins[back[0]]
    moved = size - int(lengths[back].sum())
    bins[item], bins[back] = to, home
    fill[to] += moved
    fill[home] -= moved
    return True


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin numbers from 0 for ``lengths`` (each 1 to ``capacity``), in as few bins as the search finds.

    Bins are taken from the emptiest on and made emptier while an exchange
    allows.  The search stops when the bins are as few as the total length
    allows, or after a pass that has emptied none.
    """
    lengths = np.asarray(lengths, np.int64)
    bins = best_fit(lengths, capacity)
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    searched = np.flatnonzero(fill[bins] < capacity)  # full bins have nothing to gain
    sizes, places = lengths[searched], bins[searched].copy()
    emptied = True
    while emptied and np.count_nonzero(fill) > least:
        before = np.count_nonzero(fill)
        for bin_ in np.argsort(fill, kind="stable"):
            if not 0 < fill[bin_] < capacity:
                continue
            while any(_exchange(sizes, places, fill, capacity, int(i)) for i in np.flatnonzero(places == bin_)):
                if np.count_nonzero(fill) == least:
                    break
        emptied = np.count_nonzero(fill) < before
    bins[searched] = places
    return np.unique(bins, return_inverse=True)[1]


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of each document: doc_id, piece, start, length and the checksum of its ids.

    A document is its ids and the end id 0; null text counts as empty.  A
    longer one is cut so that every piece but the first is full.
    """

    def cut(batches):
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text) + END_OF_TEXT
                tokens = len(ids) // 4
                starts = [0, *range(tokens % capacity or capacity, tokens, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], tokens])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(memoryview(ids)[4 * a:4 * b])))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed(cut: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``cut`` (a stored table with a ``length``) with ``sequence_id`` and ``offset``.

    Rows are dealt to groups by their place in the stored table, so repeated
    documents spread out and a repeated task deals them alike.
    """
    groups = -(-cut.count() // group_pieces) or 1
    schema = StructType([*cut.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        bins = pack(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        ids = (key[0].as_py() << 32) + bins
        return rows.drop_columns("_group").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    dealt = cut.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of ``docs``: where it starts, its length and checksum, and its place in a sequence."""
    return packed(saved(pieces(docs, tokenizer_file or default_tokenizer_file(), capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, tables_dir))
