"""Collapsing logged conversations that are earlier snapshots of longer ones.

Chat systems log a conversation again after every turn.  Each turn gets a
hash of its place, role and text; combined over the first k turns they
identify a prefix.  A conversation whose whole hash is the prefix of a longer
one is dropped by an anti-join, and of equal conversations the one with the
smallest id stays.  What remains is rendered as one text.

Built-in Spark functions only.  Hashes are combined by exclusive or, so a
whole conversation's hash needs no ordering beyond its turns' places, and
equal prefixes are reduced to one row before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callstar.session import saved
from callstar.sources.tables import read_table


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: conv_id, the prefix that ends with it (place, hash_a, hash_b) and whether it is the last turn."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.select("conv_id", "turn", "role", "text", F.row_number().over(by_turn).alias("place"))
    hashed = placed.select("conv_id", "turn", "role", "text", "place", _turn_hash(1).alias("a"), _turn_hash(2).alias("b"))
    return hashed.select(
        "conv_id", "place",
        F.bit_xor("a").over(so_far).alias("hash_a"),
        F.bit_xor("b").over(so_far).alias("hash_b"),
        F.lead("place").over(by_turn).isNull().alias("whole"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that are no prefix of a longer one.

    ``turns`` holds conv_id, turn, role and text.  Turns are ordered by turn
    number (nulls first), then role and text; rows repeated within a
    conversation count as turns of their own.  Rows without a conv_id belong
    to no conversation and are left out.  n_copies counts the conversations
    with exactly these turns; the smallest conv_id stands for them.
    """
    known = turns.where(F.col("conv_id").isNotNull())
    prefixes = saved(_prefixes(known), "chat-prefixes")
    key = ["place", "hash_a", "hash_b"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    longer = prefixes.where(~F.col("whole")).select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_copies")


def rendered(turns: DataFrame) -> DataFrame:
    """conv_id and the conversation as one text: ``<|role|>``, a line break, the turn's text and another break for each turn.

    A null role is written as ``unknown`` and a null text as empty.
    """
    line = F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", line.alias("line"))))
    return turns.groupBy("conv_id").agg(F.array_join(ordered["line"], "").alias("text"))


def render_maximal(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_copies and its rendered text."""
    kept = maximal_conversations(turns)
    texts = rendered(turns.join(kept.select("conv_id"), "conv_id", "left_semi"))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", "text")


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations, collapsed and rendered."""
    return render_maximal(read_table(spark, tables_dir, "conversations"))
