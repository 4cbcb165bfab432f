"""Mixing sources to target weights by hash thresholds.

Each document has a fixed hash of its id.  A source gives the documents with
the smallest hashes until its budget of words ends; a smaller budget has a
lower threshold, and a rerun takes the same documents.  Documents that are too
long for the words left are passed over and later ones are taken, unless the
source ends nearer its budget with the first of the long ones.  Documents
without words fill no budget and are not taken for it.

The threshold comes from histograms: words are summed by source and hash
bucket, the bucket in which the budget ends is split again, and the documents
around the threshold are settled one by one.  No document is ever sorted or
moved; only histograms leave the tasks.

The sources of a mix are a configured list, so one row per source is held on
the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.llm.tables import WORD, documents
from callstar.session import saved

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

_HASH_BITS = 60
_BUCKET_BITS = 10
_HASHES = 1 << _HASH_BITS
# At most this many documents of a source are settled one by one at a time; the choice is the same for any number.
SETTLED_DOCUMENTS = 512


class Stretch(NamedTuple):
    """Documents with hashes from ``start`` to ``below`` (exclusive) and ``least`` to ``most`` words."""

    start: int
    below: int
    least: int
    most: int


class Budget(NamedTuple):
    """What one source gives: every document ``copies`` times, and once more those in ``stretches`` or ``settled``."""

    source: str | None
    source_size: int
    target: float
    copies: int
    stretches: list[Stretch]
    settled: list[int]


def target_sizes(sizes: dict[str | None, int], weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                 max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Words each source should give.

    ``weights`` are dealt to the sources in code point order (null last),
    repeating.  Together they share ``total_share`` of all words; a source
    stops at ``max_copies`` times its size and the excess is shared among
    the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_ = total_share * sum(sizes.values()), {}, order
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def word_count(text: Column) -> Column:
    """Words in the whole text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _hash(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _HASH_BITS)


def _single() -> Column:
    """Tells one document from others; rows that share an id may differ in size."""
    return F.xxhash64("hash", "size")


class _Open(NamedTuple):
    """A source with ``room`` words left for the documents in ``among``."""

    among: Stretch
    room: int


def _documents_among(sizes: DataFrame, open_: dict[str | None, _Open]) -> DataFrame:
    searched = sizes.sparkSession.createDataFrame(
        [(s, *o.among) for s, o in open_.items()], "_source string, start long, below long, least long, most long"
    )
    rows = sizes.join(F.broadcast(searched), F.col("source").eqNullSafe(F.col("_source")))  # one row per source
    return rows.where("hash >= start AND hash < below AND size BETWEEN least AND most").select("source", "hash", "size")


def _whole_buckets(sizes: DataFrame, open_: dict[str | None, _Open],
                   stretches: dict[str | None, list[Stretch]]) -> dict[str | None, _Open]:
    """Add to ``stretches`` what fits up to the threshold; returns the few documents from there on, by source."""
    settle: dict[str | None, _Open] = {}
    width = _HASH_BITS
    while open_:
        width -= _BUCKET_BITS
        counted = _documents_among(sizes, open_).groupBy("source", F.shiftright("hash", width).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count("*").alias("documents")
        )
        buckets: dict[str | None, list] = {s: [] for s in open_}
        for row in counted.collect():  # at most 1,024 rows a source
            buckets[row["source"]].append((row["bucket"], row["size"], row["documents"]))
        split: dict[str | None, _Open] = {}
        for source, (among, room) in open_.items():
            found, at = sorted(buckets[source]), 0
            while at < len(found) and found[at][1] <= room:
                room -= found[at][1]
                at += 1
            # Where each bucket from the threshold on starts, and the end of the last one.
            starts = [max(among.start, bucket << width) for bucket, _, _ in found[at:]] + [among.below]
            if starts[0] > among.start:
                stretches[source].append(among._replace(below=starts[0]))
            if at == len(found):  # all fit
                settle[source] = _Open(among._replace(start=among.below), room)
                continue
            documents, taken = found[at][2], 1
            if documents > SETTLED_DOCUMENTS and width:
                split[source] = _Open(among._replace(start=starts[0], below=starts[1]), room)
                continue
            while at + taken < len(found) and documents + found[at + taken][2] <= SETTLED_DOCUMENTS:
                documents += found[at + taken][2]
                taken += 1
            settle[source] = _Open(among._replace(start=starts[0], below=starts[taken]), room)
        open_ = split
    return settle


def _choices(sizes: DataFrame, room: dict[str | None, int]) -> dict[str | None, tuple[list[Stretch], list[int]]]:
    """Per source the stretches and single documents that come nearest to ``room`` words."""
    stretches: dict[str | None, list[Stretch]] = {s: [] for s in room}
    settled: dict[str | None, list[int]] = {s: [] for s in room}
    left = dict(room)
    over: dict[str | None, tuple[int, list[Stretch], list[int]]] = {}  # the choice that ends with the first document too long for it
    open_ = {s: _Open(Stretch(0, _HASHES, 1, (1 << 63) - 1), r) for s, r in room.items() if r > 0}
    while open_:
        settle = _whole_buckets(sizes, open_, stretches)
        open_ = {}
        singles: dict[str | None, list] = {s: [] for s in settle}
        rows = _documents_among(sizes, settle).groupBy("source", "hash", "size").agg(F.count("*").alias("rows"))
        for row in rows.withColumn("single", _single()).collect():
            singles[row["source"]].append((row["hash"], row["size"] * row["rows"], row["single"]))
        for source, (among, words) in settle.items():
            for _, size, single in sorted(singles[source]):
                if size <= words:
                    words -= size
                    settled[source].append(single)
                elif source not in over:
                    over[source] = (size - words, list(stretches[source]), [*settled[source], single])
            left[source] = words
            if words and among.below < _HASHES:
                open_[source] = _Open(Stretch(among.below, _HASHES, 1, words), words)
    return {s: over[s][1:] if s in over and over[s][0] < left[s] else (stretches[s], settled[s]) for s in room}


def budgets(sizes: DataFrame, **shares) -> list[Budget]:
    """One :class:`Budget` per source of ``sizes`` (source, hash, size), for :func:`target_sizes` of it."""
    totals = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(totals, **shares)
    copies = {s: int(targets[s] // totals[s]) if totals[s] else 0 for s in totals}
    choices = _choices(sizes, {s: int(targets[s] - copies[s] * totals[s]) for s in totals})
    return [Budget(s, totals[s], targets[s], copies[s], *choices[s]) for s in totals]


def with_copies(docs: DataFrame, plan: list[Budget]) -> DataFrame:
    """``docs`` (source, hash, size and others) with ``_copies`` (0 to 2), and its source's ``source_size`` and ``target``."""
    schema = ("_source string, source_size long, target double, copies long, "
              "stretches array<struct<start: long, below: long, least: long, most: long>>, settled array<long>")
    rows = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))  # one row per source
    hash_, size = F.col("hash"), F.col("size")
    chosen = F.exists("stretches", lambda s: (hash_ >= s.start) & (hash_ < s.below) & size.between(s.least, s.most))
    chosen = chosen | F.array_contains("settled", _single())
    joined = docs.join(rows, F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("_copies", F.col("copies") + chosen.cast("long")).drop("_source", "copies", "stretches", "settled")


def _measures() -> list[Column]:
    return [word_count(F.col("text")).alias("size"), _hash(F.col("doc_id")).alias("hash")]


def _sizes(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", *_measures()), "mix-sizes")


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as the mix takes it."""
    plan = budgets(_sizes(docs), **shares)
    rows = with_copies(docs.select("source", *_measures(), F.struct(*docs.columns).alias("_doc")), plan)
    return rows.select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select("_doc.*")


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    sizes = _sizes(documents(spark, tables_dir))
    rows = with_copies(sizes, budgets(sizes))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"))
