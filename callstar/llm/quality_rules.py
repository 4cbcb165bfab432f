"""Rule-based quality verdicts on documents and on the hosts they come from.

Every document is measured by counts of its words, symbols, repeated lines
and repeated three-word windows.  Rule failures are added up per host, each
host's failure rate is shrunk towards the rate usual among hosts (an
empirical beta prior, so a host with three documents is not judged on them
alone), and hosts beyond a bound are rejected with all their documents.

Everything is built-in Spark functions.  A text is measured inside its own
row, so no words are shuffled; only one row per host is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.llm.tables import WORD, documents
from callstar.session import saved

MIN_WORDS = 50
MAX_HOST_FAILURE_RATE = 0.5


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        def repeated(window: Column, at: Column) -> Column:
            same_before = F.get(windows, at - 1)["hash"] == window["hash"]
            same_after = F.get(windows, at + 1)["hash"] == window["hash"]
            return F.coalesce(same_before, F.lit(False)) | F.coalesce(same_after, F.lit(False))

        positions = F.transform(
            F.filter(windows, repeated), lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def windows(w: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")),
        ))

    return _with(words, lambda w: F.when(F.size(w) >= 3, _with(windows(w), covered)).otherwise(0))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts over the whole text, all bigint; null counts as empty.

    n_words; word_chars (code points in words); n_symbols (characters of
    ``#*$%&|<>``); n_shouts (doubled exclamation or question marks); n_lines
    (lines with a word) and n_dup_lines (those equal to an earlier line);
    n_repeat_words (words in three-word windows found twice or more).
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    per_words = _with(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        _repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
    ))
    per_lines = _with(lines, lambda x: F.struct(
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ))
    return {
        "_words": per_words,
        "_lines": per_lines,
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_shouts": F.regexp_count(text, F.lit(r"[!?]{2}")).cast("bigint"),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of :func:`text_counts`, base_failed and rules_failed.

    base_failed: under 50 words, or more than half of the words in repeated
    windows.  rules_failed: base_failed, or more than one symbol or shout per
    ten words, or more than three in ten lines repeated.  Columns of ``docs``
    with these names are replaced.
    """
    out = docs.withColumns(text_counts(F.col("text")))
    out = out.withColumns({
        **{name: F.col("_words")[name] for name in ("n_words", "word_chars", "n_repeat_words")},
        **{name: F.col("_lines")[name] for name in ("n_lines", "n_dup_lines")},
    }).drop("_words", "_lines")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", base).withColumn(
        "rules_failed",
        F.col("base_failed")
        | (10 * F.col("n_symbols") > F.col("n_words"))
        | (10 * F.col("n_shouts") > F.col("n_words"))
        | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")),
    )


def host_failure_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """One row per non-null host: documents, failures and the shrunk failure_rate.

    The beta prior has the mean of all hosts' rates; its strength comes from
    how much the rates differ beyond what chance explains.  With fewer than
    two hosts there is nothing to shrink towards and the prior is worth one
    document.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("documents"), F.sum(F.col("rules_failed").cast("bigint")).alias("failures")
    )
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("per_document")
    ).first()
    mean = seen["mean"] or 0.0
    chance = mean * (1 - mean)
    between = (seen["spread"] or 0.0) - chance * (seen["per_document"] or 0.0)
    if seen["spread"] is None or chance == 0:
        strength = 1.0
    else:
        strength = max(1.0, chance / max(between, chance * 1e-4) - 1)
    shrunk = (F.col("failures") + F.lit(mean * strength)) / (F.col("documents") + F.lit(strength))
    return hosts.withColumn("failure_rate", shrunk)


def with_verdicts(judged: DataFrame, host: str = "source",
                  max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``judged`` (the rows of :func:`measured`) with a boolean ``kept``.

    A document goes if it fails a rule itself or if its host's shrunk failure
    rate is above ``max_host_rate``.  Documents without a host are judged by
    the rules alone.  Pass a stored table: it is read twice.
    """
    rejected = host_failure_rates(judged, host).where(F.col("failure_rate") > max_host_rate)
    # Stored first, so that Spark knows how few they are before it would shuffle the documents by host.
    rejected = saved(rejected.select(F.col(host).alias("_rejected_host")), "rejected-hosts")
    joined = judged.join(rejected, F.col(host) == F.col("_rejected_host"), "left")
    return joined.withColumn("kept", ~F.col("rules_failed") & F.col("_rejected_host").isNull()).drop("_rejected_host")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules and their host's verdict keep, unchanged."""
    names = docs.columns
    judged = docs.select(F.struct(*names).alias("_doc"), F.col("text"), F.col("source"))
    judged = saved(measured(judged).select("_doc", "source", "rules_failed"), "rule-verdicts")
    return with_verdicts(judged).where("kept").select("_doc.*")


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its counts, whether the two base rules fail it, and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = measured(documents(spark, tables_dir).select("doc_id", "source", "text"))
    judged = saved(judged.select(*columns, "source", "rules_failed"), "rule-counts")
    return with_verdicts(judged).select(*columns, "kept")
