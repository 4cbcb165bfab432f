"""Token ids stored as grammar-compressed blocks with random access.

A block holds the ids of consecutive documents, in doc_id order.  Frequent
pairs of neighbouring ids are replaced by new symbols again and again
(Re-Pair), so repeated phrases shrink to a few symbols.  The block keeps the
rules and each rule's expansion length; with these any stretch of a document
is decoded without touching the rest.

Blocks are rows of a Parquet table whose binary columns hold little-endian
unsigned integers, so they live in any store Spark writes to, and a failed
task leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.llm.tables import documents
from callstar.llm.tokens import default_tokenizer_file, text_encoder
from callstar.session import scratch_path

END_OF_TEXT = (0).to_bytes(4, "little")
BLOCK_TOKENS = 1_000_000
# A rule is stored in 8 bytes and saves one 2-byte symbol at each use.
MIN_USES = 8
_TABLE_BITS = 18

BLOCK_SCHEMA = (
    "part int, block int, part_start bigint, doc_ids array<bigint>, token_counts array<bigint>, "
    "symbol_counts array<bigint>, first_rule bigint, symbol_bytes int, symbols binary, rules binary, rule_lengths binary"
)


class Grammar(NamedTuple):
    """``symbols`` with values from ``first_rule`` on standing for the pairs in ``rules``."""

    symbols: np.ndarray
    symbol_counts: np.ndarray
    first_rule: int
    rules: np.ndarray

    @property
    def rule_lengths(self) -> np.ndarray:
        """How many ids each rule expands to."""
        lengths = np.ones(len(self.rules), np.int64)
        left, right = self.rules.T - self.first_rule
        for i in range(len(self.rules)):
            lengths[i] = (lengths[left[i]] if left[i] >= 0 else 1) + (lengths[right[i]] if right[i] >= 0 else 1)
        return lengths


# A pair is one number twice as wide as a symbol; its slot is the high bits of a product with an odd number.
_FACTORS = {32: np.uint32(0x9E3779B1), 64: np.uint64(0x9E3779B97F4A7C15)}


def _slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * _FACTORS[bits]) >> pairs.dtype.type(bits - _TABLE_BITS)


def _frequent_pairs(symbols: np.ndarray, live: np.ndarray, most_rules: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a frequent pair is replaced, and each place's number among the new rules.

    In a run of one symbol every second place counts.  Where two frequent
    pairs overlap the more frequent one is taken, so the most frequent pair
    always gets a rule.  Frequent pairs are looked up in a hashed table; one
    whose slot another frequent pair holds waits until that one is replaced.

    ``live`` marks the places where a pair to be counted begins.  Rare pairs
    are taken out of it, as a pair of given symbols never gets more frequent.
    """
    near = np.flatnonzero(live)
    pair = (symbols[near] << symbols.dtype.type(4 * symbols.itemsize)) | symbols[near + 1]
    ordered = np.sort(pair)
    kinds = ordered[MIN_USES - 1:]
    kinds = kinds[kinds == ordered[:len(kinds)]]
    kinds = kinds[np.r_[True, kinds[1:] != kinds[:-1]]] if len(kinds) else kinds
    if len(kinds) == 0:
        return kinds, kinds
    kind_in = np.full(1 << _TABLE_BITS, -1, np.int32)
    kind_in[_slots(kinds)] = np.arange(len(kinds))
    kind = kind_in[_slots(pair)]
    live[near[kind < 0]] = False
    found = kinds[kind] == pair
    at, kind = near[found], kind[found]
    # Neighbours in ``at`` overlap if their places are adjacent.
    starts = np.r_[True, (np.diff(at) != 1) | (kind[1:] != kind[:-1])]
    place = np.arange(len(at))
    chosen = (place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0
    uses = np.bincount(kind[chosen], minlength=len(kinds))
    chosen &= uses[kind] >= MIN_USES
    at, kind = at[chosen], kind[chosen]
    rank = np.empty(len(kinds), np.int32)
    rank[np.argsort(uses, kind="stable")] = np.arange(len(kinds))
    touching, higher = np.diff(at) == 1, np.diff(rank[kind]) > 0
    chosen = np.ones(len(at), bool)
    chosen[:-1] &= ~(touching & higher)
    chosen[1:] &= ~(touching & ~higher & chosen[:-1])
    at, kind = at[chosen], kind[chosen]
    uses = np.bincount(kind, minlength=len(kinds))
    kept = np.flatnonzero(uses >= MIN_USES)
    kept = kept[np.argsort(-uses[kept], kind="stable")[:most_rules]]
    number = np.full(len(kinds), -1, np.int32)
    number[kept] = np.arange(len(kept))
    new = number[kind]
    return at[new >= 0], new[new >= 0]


def compress(ids: np.ndarray, token_counts: np.ndarray) -> Grammar:
    """Re-Pair over documents of ``token_counts`` ids laid end to end; no rule spans two documents.

    Rounds go on until no frequent pair is left or all symbols are in use.
    Symbols stay below 65,536 if the ids do, so that they fit in two bytes.
    """
    first_rule = int(ids.max(initial=0)) + 1
    limit = 1 << (16 if first_rule <= 1 << 16 else 31)
    symbols = ids.astype(np.uint32 if limit == 1 << 16 else np.uint64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(token_counts) - 1] = True
    live = ~last
    rules = np.empty((0, 2), np.int64)
    while len(symbols) > 1 and first_rule + len(rules) < limit:
        at, number = _frequent_pairs(symbols, live, limit - first_rule - len(rules))
        if len(at) == 0:
            break
        pairs = np.empty((number.max() + 1, 2), np.int64)
        pairs[number] = np.stack([symbols[at], symbols[at + 1]], 1)
        symbols[at] = first_rule + len(rules) + number
        last[at] = last[at + 1]
        live[at], live[at - 1] = ~last[at], ~last[at - 1]
        rules = np.concatenate([rules, pairs])
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, last, live = symbols[stay], last[stay], live[stay]
    return Grammar(symbols.astype(np.int64), np.diff(np.flatnonzero(last), prepend=-1), first_rule, rules)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray, rule_lengths: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())

    # All rules written out once, one after the other; a rule only names earlier ones.
    begins = np.cumsum(rule_lengths) - rule_lengths
    written = np.arange(len(rules)) + first_rule
    while (written >= first_rule).any():
        rule = written >= first_rule
        width = 1 + rule
        at = (np.cumsum(width) - width)[rule]
        pair = rules[written[rule] - first_rule]
        written = np.repeat(written, width)
        written[at], written[at + 1] = pair[:, 0], pair[:, 1]
    # Plain ids follow the rules in the table that both are read from.
    plain = np.arange(first_rule)
    table = np.concatenate([plain, written])
    is_rule = symbols >= first_rule
    number = np.where(is_rule, symbols - first_rule, 0)
    lengths = np.where(is_rule, rule_lengths[number], 1) if len(rules) else np.ones(len(symbols), np.int64)
    starts = np.where(is_rule, first_rule + begins[number], symbols) if len(rules) else symbols
    return table[ragged(starts, lengths)]


class Block:
    """A stored block, decoded as far as asked for."""

    def __init__(self, row: dict):
        self.doc_ids, self.first_rule = row["doc_ids"], row["first_rule"]
        self.token_counts = np.array(row["token_counts"], np.int64)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}").astype(np.int64)
        self.rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
        self.rule_lengths = np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64)
        self._ends = np.cumsum(np.array(row["symbol_counts"], np.int64))

    def all_ids(self) -> np.ndarray:
        """The ids of all its documents, end to end."""
        return expand(self.symbols, self.first_rule, self.rules, self.rule_lengths)

    def ids(self, document: int, begin: int = 0, end: int | None = None) -> np.ndarray:
        """Ids ``begin`` to ``end`` (exclusive) of one document, by its place in the block.

        Expansion lengths tell which symbols cover the stretch; only those are expanded.
        """
        end = int(self.token_counts[document]) if end is None else min(end, int(self.token_counts[document]))
        symbols = self.symbols[self._ends[document - 1] if document else 0:self._ends[document]]
        if begin >= end:
            return symbols[:0]
        lengths = np.ones(len(symbols), np.int64)
        rule = symbols >= self.first_rule
        lengths[rule] = self.rule_lengths[symbols[rule] - self.first_rule]
        ends = np.cumsum(lengths)
        first, last = np.searchsorted(ends, [begin, end - 1], side="right")
        skipped = int(ends[first] - lengths[first])
        found = expand(symbols[first:last + 1], self.first_rule, self.rules, self.rule_lengths)
        return found[begin - skipped:end - skipped]


def _stored(part: int, block: int, start: int, doc_ids: list, counts: list[int], ids: list[bytes]) -> dict:
    token_counts = np.array(counts, np.int64)
    grammar = compress(np.frombuffer(b"".join(ids), "<u4"), token_counts)
    width = 2 if grammar.first_rule + len(grammar.rules) <= 1 << 16 else 4
    return {
        "part": part, "block": block, "part_start": start, "doc_ids": doc_ids, "token_counts": counts,
        "symbol_counts": grammar.symbol_counts.tolist(), "first_rule": grammar.first_rule, "symbol_bytes": width,
        "symbols": grammar.symbols.astype(f"<u{width}").tobytes(), "rules": grammar.rules.astype("<u4").tobytes(),
        "rule_lengths": grammar.rule_lengths.astype("<u4").tobytes(),
    }


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode every whole text (null: empty), end each with id 0, and write the blocks to ``path``.

    Documents are in ascending doc_id order over the blocks of all parts;
    null ids come first and rows with one id follow each other by text.
    """

    def blocks(batches) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer_file), TaskContext.get().partitionId()
        schema = pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("token_counts", pa.list_(pa.int64())), ("symbol_counts", pa.list_(pa.int64())), ("first_rule", pa.int64()),
            ("symbol_bytes", pa.int32()), ("symbols", pa.binary()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
        ])
        block, start, held, doc_ids, counts, ids = 0, 0, 0, [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = encoder.encode(text) + END_OF_TEXT
                doc_ids.append(doc_id)
                counts.append(len(own) // 4)
                ids.append(own)
                held += counts[-1]
                if held >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pylist([_stored(part, block, start, doc_ids, counts, ids)], schema)
                    block, start, held, doc_ids, counts, ids = block + 1, start + held, 0, [], [], []
        if ids:
            yield pa.RecordBatch.from_pylist([_stored(part, block, start, doc_ids, counts, ids)], schema)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``: how many ids the store holds before each."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    tokens = F.aggregate("token_counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    sizes = stored.groupBy("part").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part of the store, so the ordered window and the broadcast stay small.
    offsets = sizes.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_before"))
    return stored.join(F.broadcast(offsets), "part").withColumn("start", F.col("_before") + F.col("part_start")).drop("_before")


def stored_documents(stored: DataFrame) -> DataFrame:
    """Per document of the store: doc_id, start (ids before it), n_tokens and the checksum of its decoded ids."""

    def decode(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                ids = memoryview(block.all_ids().astype("<u4").tobytes())
                ends = np.cumsum(block.token_counts)
                starts = ends - block.token_counts
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.doc_ids, pa.int64()), pa.array(starts + row["start"]), pa.array(block.token_counts),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return stored.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_store_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to a new token store in the shared folder and describe each as read back."""
    path = scratch_path(spark, "token-store")
    write_token_store(documents(spark, tables_dir), path, default_tokenizer_file())
    return stored_documents(read_token_store(spark, path))
