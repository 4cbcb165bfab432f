"""Phrases whose words stand together far more often than chance would have it.

1. Texts become blocks: the words of a few million words of one language as
   numbers, with a mark wherever punctuation or a document ends.
2. Words are ranked by frequency over all blocks, one language after the
   other.  A pair of neighbours is a place in a huge table of rank by rank, and
   a language fills one square of it.  The square's first tiles, where the
   frequent words are, are counted by direct address; pairs of the other,
   sparse tiles are sorted and counted in runs.
3. Frequent pairs are ranked in turn, and the same counting of ranked phrase
   by following word finds the frequent phrases of three words, and so on.
4. Each phrase is cut in two where its parts explain it best, and scored by
   how much more often it occurs than those parts would meet by chance.

Only phrases that reach the wanted count are followed, which loses nothing:
every part of a frequent phrase is at least as frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.llm.tables import documents
from callstar.operators.keys import number_rows
from callstar.session import saved

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
BLOCK_WORDS = 2_000_000
# Tiles of 256 by 256 ranks; a language's first 1,024 rows and columns of them may be counted by direct address.
TILE = 256
TILED_RANKS = 1024 * TILE
# Counts are stored and sent by region of 2,048 by 2,048 ranks, and so many rows of one are summed at a time.
REGION = 2048
MERGED_ROWS = 64
# A language's frequent words are sent to its blocks in lists of at most so many.
LISTED_WORDS = 1 << 18

BREAK = 0
# A-Z to lower case, tab to a space, and every mark that ends a piece to a line feed.
_LETTERS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
    b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n",
)
_GAP = -1

BLOCK_SCHEMA = "block bigint, lang string, words array<string>, counts array<bigint>, sequence binary"
KNOWN_SCHEMA = "block bigint, length int, region bigint, places binary, values binary"


class _Numbers(dict):
    """Numbers words from 1 on in the order they are met."""

    def __init__(self):
        super().__init__({b"": _GAP, b"\n": BREAK})

    def __missing__(self, word: bytes) -> int:
        out = self[word] = len(self) - 1
        return out


def _numbered(text: str, numbers: _Numbers) -> np.ndarray:
    """The text's words as numbers, with a break after each piece."""
    words = text.encode("utf-8", "replace").translate(_LETTERS).replace(b"\n", b" \n ").split(b" ")
    found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    return np.append(found[found != _GAP], np.int32(BREAK))


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, all lowest bytes first, so that the zeros of small numbers cost nothing."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def word_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Blocks of about ``block_words`` words or fewer: the words with their counts, and the sequence of their numbers."""
    schema = pa.schema([
        ("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
        ("sequence", pa.binary()),
    ])

    def row(block: int, lang: str, numbers: _Numbers, parts: list[np.ndarray]) -> dict:
        sequence, words = np.concatenate(parts), list(numbers)[2:]
        counts = np.bincount(sequence, minlength=len(words) + 1)
        # Numbered anew, frequent words first, most numbers are small.
        order = np.argsort(-counts[1:], kind="stable") + 1
        renumbered = np.zeros(len(words) + 1, np.int32)
        renumbered[order] = np.arange(1, len(words) + 1)
        return {"block": block, "lang": lang, "words": [words[i - 1].decode() for i in order.tolist()], "counts": counts[order],
                "sequence": _pack(renumbered[sequence])}

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        open_blocks: dict[str, tuple[_Numbers, list]] = {}
        held: Counter[str] = Counter()

        def closed(lang: str) -> pa.RecordBatch:
            nonlocal block
            block += 1
            del held[lang]
            return pa.RecordBatch.from_pylist([row(block, lang, *open_blocks.pop(lang))], schema)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                numbers, parts = open_blocks.setdefault(lang, (_Numbers(), []))
                parts.append(_numbered(text, numbers))
                held[lang] += len(parts[-1])
                if held.total() >= block_words:
                    yield closed(held.most_common(1)[0][0])
        for lang in list(open_blocks):
            yield closed(lang)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(blocks, BLOCK_SCHEMA)


def pair_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of ranks (below 2**31), and how often each occurs."""
    side = TILED_RANKS // TILE
    # The ranks of one language begin anywhere; its tiles are counted from there.
    first_left, first_right = (int(ranks.min()) // TILE * TILE if len(ranks) else 0 for ranks in (left, right))
    left, right = left - first_left, right - first_right
    near = (left < TILED_RANKS) & (right < TILED_RANKS)
    tile = (left[near] // TILE) * side + right[near] // TILE
    in_tile = np.bincount(tile, minlength=side * side)
    # A tile with half as many pairs as places is counted by address, so all counters together are at most twice the pairs.
    dense = np.flatnonzero(2 * in_tile >= TILE * TILE)
    slot = np.full(side * side, -1, np.int32)
    slot[dense] = np.arange(len(dense))
    slot = slot[tile]
    addressed = np.zeros(len(left), bool)
    addressed[np.flatnonzero(near)[slot >= 0]] = True
    place = (slot[slot >= 0].astype(np.int64) * TILE + left[addressed] % TILE) * TILE + right[addressed] % TILE
    counters = np.bincount(place, minlength=len(dense) * TILE * TILE)
    met = np.flatnonzero(counters)
    of_tile = dense[met // (TILE * TILE)]
    dense_left, dense_right = of_tile // side * TILE + met // TILE % TILE, of_tile % side * TILE + met % TILE
    pairs, uses = np.unique((left[~addressed] << 32) | right[~addressed], return_counts=True)
    return (
        np.concatenate([dense_left, pairs >> 32]) + first_left, np.concatenate([dense_right, pairs & 0xFFFFFFFF]) + first_right,
        np.concatenate([counters[met], uses]),
    )


def _in_regions(left: np.ndarray, right: np.ndarray, values: np.ndarray) -> dict[str, list]:
    """A table of distinct pairs with values, as one packed row for each region of the table of all pairs."""
    region = ((left // REGION) << 32) | (right // REGION)
    place = left % REGION * REGION + right % REGION
    order = np.lexsort((place, region))
    region, place, values = region[order], place[order], values[order]
    starts = np.flatnonzero(np.diff(region, prepend=-1)).tolist()
    spans = list(zip(starts, [*starts[1:], len(region)]))
    return {
        "region": [int(region[a]) for a, _ in spans],
        "places": [_pack(np.diff(place[a:b], prepend=0)) for a, b in spans],
        "values": [_pack(values[a:b]) for a, b in spans],
    }


def _pairs(region: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (region >> 32) * REGION + places // REGION, (region & 0xFFFFFFFF) * REGION + places % REGION


def _summed(places: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct place with the sum of its uses, by direct address if there are enough of them."""
    if 8 * len(places) >= REGION * REGION:
        counters = np.bincount(places, uses)
        met = np.flatnonzero(counters)
        return met, counters[met].astype(np.int64)
    order = np.argsort(places)
    places, uses = places[order], uses[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    return places[starts], np.add.reduceat(uses, starts)


def _merged(key: tuple, rows: pa.Table) -> pa.Table:
    """The rows of one region and part as one row."""
    places = np.concatenate([np.cumsum(_unpack(p)) for p in rows["places"].to_pylist()])
    places, uses = _summed(places, np.concatenate([_unpack(v) for v in rows["values"].to_pylist()]))
    return pa.table({"region": [key[0].as_py()], "part": pa.array([key[1].as_py()], pa.int64()),
                     "places": [_pack(np.diff(places, prepend=0))], "values": [_pack(uses)]})


def pair_totals(partial: DataFrame, blocks: int, min_count: int) -> DataFrame:
    """left, right and n of the pairs that all blocks together hold ``min_count`` times.

    At most about ``MERGED_ROWS`` rows of a region are summed in one task,
    then their sums, and so on, so the region of the most frequent pairs is no bottleneck.
    """
    parts = -(-blocks // MERGED_ROWS)
    merged = partial.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
    columns = "region bigint, part bigint, places binary, values binary"
    merged = merged.select("region", "part", "places", "values").groupBy("region", "part").applyInArrow(_merged, columns)
    while parts > 1:
        parts = -(-parts // MERGED_ROWS)
        merged = merged.withColumn("part", F.floor(F.col("part") / MERGED_ROWS)).groupBy("region", "part").applyInArrow(_merged, columns)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                uses = _unpack(row["values"])
                left, right = _pairs(row["region"], np.cumsum(_unpack(row["places"]))[uses >= min_count])
                yield pa.RecordBatch.from_pydict({"left": left, "right": right, "n": uses[uses >= min_count]})

    return merged.mapInArrow(frequent, "left bigint, right bigint, n bigint")


def _known_in_blocks(partial: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    """The phrases of ``ranked`` (left, right, rank) that each block holds, packed by region."""

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table(_in_regions(*(rows[c].to_numpy() for c in ("left", "right", "rank"))))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, own = np.cumsum(_unpack(row["known"])), np.cumsum(_unpack(row["places"]))
                at = np.flatnonzero(own[np.minimum(np.searchsorted(own, known), len(own) - 1)] == known)
                yield pa.RecordBatch.from_pydict({
                    "block": [row["block"]], "length": pa.array([length], pa.int32()), "region": [row["region"]],
                    "places": [_pack(np.diff(known[at], prepend=0))], "values": [_pack(_unpack(row["ranks"])[at])]})

    region = F.shiftleft(F.floor(F.col("left") / REGION), 32) + F.floor(F.col("right") / REGION)
    regions = ranked.groupBy(region.alias("region")).applyInArrow(packed, "region bigint, places binary, values binary")
    both = partial.select("block", "region", "places").join(
        saved(regions, "ranked-regions").select("region", F.col("places").alias("known"), F.col("values").alias("ranks")), "region")
    return both.mapInArrow(matched, KNOWN_SCHEMA)


def _looked_up(keys: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The rank of each key, or -1 for one that is not in ``known``."""
    if len(known) == 0:
        return np.full(len(keys), -1)
    order = np.argsort(known)
    known, ranks = known[order], ranks[order]
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, ranks[at], -1)


def _words_in_blocks(blocks: DataFrame, words: DataFrame) -> DataFrame:
    """The frequent words of each block: their numbers in the block and their ranks."""

    def matched(key: tuple, rows: pa.Table) -> pa.Table:
        numbers, ranks = [], []
        for own, known, known_ranks in zip(*(rows[c] for c in ("words", "known", "ranks"))):
            at = pc.index_in(own.values, value_set=known.values)
            numbers.append(np.flatnonzero(at.is_valid()) + 1)
            ranks.append(known_ranks.values.take(at.drop_null()).to_numpy())
        number, rank = np.concatenate(numbers), np.concatenate(ranks)
        order = np.argsort(number)
        return pa.table({"block": [key[0].as_py()], "length": pa.array([1], pa.int32()), "region": [0],
                         "places": [_pack(np.diff(number[order], prepend=0))], "values": [_pack(rank[order])]})

    lists = words.groupBy("lang", F.floor(F.col("rank") / LISTED_WORDS)).agg(F.collect_list(F.struct("phrase", "rank")).alias("_w"))
    lists = saved(lists.select("lang", F.col("_w.phrase").alias("known"), F.col("_w.rank").alias("ranks")), "word-lists")
    return blocks.select("block", "lang", "words").join(lists, "lang").groupBy("block").applyInArrow(matched, KNOWN_SCHEMA)


def _longer_phrases(key: tuple, blocks: pa.Table, known: pa.Table) -> pa.Table:
    """Counts of the phrases one word longer than the longest in ``known``, within one block, packed by region."""
    block, known = blocks.to_pylist()[0], known.to_pylist()
    sequence = _unpack(block["sequence"])
    word_ranks = np.full(int(sequence.max(initial=0)) + 1, -1)
    longest = max((row["length"] for row in known), default=1)
    phrase_ranks: dict[int, list] = {size: [] for size in range(2, longest + 1)}
    for row in known:
        places, ranks = np.cumsum(_unpack(row["places"])), _unpack(row["values"])
        if row["length"] == 1:
            word_ranks[places] = ranks
        else:
            left, right = _pairs(row["region"], places)
            phrase_ranks[row["length"]].append(((left << 32) | right, ranks))
    words = word_ranks[sequence]
    at = np.flatnonzero(words >= 0)  # where a phrase of the current length begins
    phrases = words[at]
    for size in range(2, longest + 2):
        # The phrase without its first word must be frequent as well.
        follows = np.flatnonzero(np.diff(at) == 1)
        at, phrases, last = at[follows], phrases[follows], words[at[follows] + size - 1]
        if size <= longest:
            pairs, ranks = (np.concatenate(side) if side else np.empty(0, np.int64) for side in (list(zip(*phrase_ranks[size])) or [(), ()]))
            found = _looked_up((phrases << 32) | last, pairs, ranks)
            at, phrases = at[found >= 0], found[found >= 0]
    packed = _in_regions(*pair_counts(phrases, last))
    return pa.table({
        "block": pa.array([key[0].as_py()] * len(packed["region"]), pa.int64()), "region": pa.array(packed["region"], pa.int64()),
        "places": pa.array(packed["places"], pa.binary()), "values": pa.array(packed["values"], pa.binary())})


def _ranked(counts: DataFrame) -> DataFrame:
    """``counts`` with ``rank``: from 0 on, language by language, each with its highest n first."""
    return number_rows(counts, ["lang", F.desc("n"), "phrase"], "rank").withColumn("rank", F.col("rank") - 1)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words found ``min_count`` times in a language, and each language's words.

    The first table has lang, phrase, length and n; the second lang and total.
    """
    blocks = saved(word_blocks(docs, block_words), "word-blocks")
    pairs = F.arrays_zip("words", "counts")
    in_blocks = blocks.select("lang", F.explode(pairs).alias("word")).select(
        "lang", F.col("word.words").alias("phrase"), F.col("word.counts").alias("uses"))
    counted = saved(in_blocks.groupBy("lang", "phrase").agg(F.sum("uses").alias("n")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = saved(_ranked(counted.where(F.col("n") >= min_count)), "ranked-words")
    last_words = words.select(F.col("rank").alias("right"), F.col("phrase").alias("_last"))
    found = [words]
    known = saved(_words_in_blocks(blocks, words), "words-in-blocks")
    sequences, n_blocks = blocks.select("block", "sequence").groupBy("block"), blocks.count()
    for length in range(2, max_words + 1):
        partial = saved(sequences.cogroup(known.groupBy("block")).applyInArrow(
            _longer_phrases, "block bigint, region bigint, places binary, values binary"), "phrase-counts")
        longer = saved(pair_totals(partial, n_blocks, min_count), "pair-totals")
        shorter = found[-1].select(F.col("rank").alias("left"), "lang", "phrase")
        longer = saved(_ranked(longer.join(shorter, "left").join(last_words, "right").select(
            "lang", F.concat_ws(" ", "phrase", "_last").alias("phrase"), "left", "right", "n")), "ranked-phrases")
        if longer.isEmpty():
            break
        found.append(longer)
        if length < max_words:
            known = known.unionByName(saved(_known_in_blocks(partial, longer.select("left", "right", "rank"), length), "phrases-in-blocks"))
    phrases = found[0].select("lang", "phrase", F.lit(1).alias("length"), "n")
    for length, longer in enumerate(found[1:], 2):
        phrases = phrases.unionByName(longer.select("lang", "phrase", F.lit(length).alias("length"), "n"))
    return phrases, totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each language's ``top`` phrases of two words or more: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and the two parts of its lowest-scoring cut,
    n all words of the language; the score is floor(1000 a n / (l r)).  A
    phrase that only ever occurs within one longer phrase is left out.  A-Z
    count as lower case, documents without a language belong to ``und``,
    null texts count as empty, and repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words, block_words)
    longer = phrases.where("length > 1")
    words = F.split("phrase", " ")

    def part(first, size):
        return F.array_join(F.slice(words, first, size), " ")

    inside = longer.where("length > 2").select("lang", F.col("n").alias("a"), F.explode(F.array(
        part(F.lit(1), F.col("length") - 1), part(F.lit(2), F.col("length") - 1))).alias("phrase")).distinct()
    cuts = longer.withColumnRenamed("n", "a").join(inside, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "length", "a", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("_first"),
        part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("_rest"))
    counts = phrases.select("lang", "phrase", "n")
    scored = (
        cuts.join(counts.toDF("lang", "_first", "l"), ["lang", "_first"])
        .join(counts.toDF("lang", "_rest", "r"), ["lang", "_rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
    )
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    scored = scored.withColumn("_over", a * n * F.lit(1000).cast("decimal(4,0)")).withColumn("_under", l * r)
    scored = scored.withColumn("score", F.expr("_over div _under"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_best"))
    best = best.select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(documents(spark, tables_dir))
