"""Quality scores learned from preference pairs.

A labelled good document is preferred to a labelled poor one.  The
Bradley-Terry model gives the chance of each preference as the logistic
function of the difference of two scores, and a score is a weighted sum of
text features, so fitting it is logistic regression on feature differences.
The cut between good and poor is a quantile of the scores: the share of
documents that the labels call poor.

Only the fit sees labels, on a bounded sample; scoring is one pass over the
whole texts.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstar.llm.tables import documents
from callstar.sources.tables import read_table

# Labelled documents of each class that the model is fitted on, at most.
MAX_LABELLED = 4000
PAIRS_PER_DOCUMENT = 10
# A document at the cut scores exactly this.
CUT_SCORE = 0.3
HELD_OUT_FOLDS = 5

_MARKS = "#*$%&|<>!?"
FEATURES = (
    "log_words", "word_length", "marks_per_word", "upper_share", "digit_share", "stops_per_word",
    "repeated_next", "distinct_words", "top_word_share", "repeated_lines", "short_text",
)


def text_features(text: str | None) -> list[float]:
    """The values of :data:`FEATURES` over the whole text; all but log_words and word_length lie near 0 to 1."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    counts = Counter(words)
    letters = len(text) - text.count(" ") or 1
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        math.log1p(len(words)),
        min(letters / n, 40.0) / 10,
        min(sum(map(text.count, _MARKS)) / n, 3.0),
        sum(map(str.isupper, words)) / n,
        min(sum(map(text.count, "0123456789")) / letters, 1.0),
        min((text.count(".") + text.count(",")) / n, 1.0),
        sum(map(str.__eq__, words, words[1:])) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        1.0 if len(words) < 20 else 0.0,
    ]


class RankingModel(NamedTuple):
    """Score = weights x (features - centre) / scale; documents above ``cut`` count as good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def latent(self, features: np.ndarray) -> np.ndarray:
        """Bradley-Terry scores, on a scale without bounds."""
        return (features - self.centre) / self.scale @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that reach :data:`CUT_SCORE` at the cut."""
        above = np.clip(self.latent(features) - self.cut, -500, 500)
        return 1 / (1 + (1 - CUT_SCORE) / CUT_SCORE * np.exp(-above))


def fit_ranking(features: np.ndarray, good: np.ndarray, poor_share: float, ridge: float = 1e-3,
                steps: int = 50, seed: int = 7) -> RankingModel:
    """Fit weights so that good documents beat poor ones, and cut at the quantile ``poor_share``.

    The quantile is taken over both classes weighted to ``poor_share``.
    With only one class there is nothing to compare: all weights are 0 and
    every document counts as that class.
    """
    width = features.shape[1]
    if good.all() or not good.any():
        cut = -1.0 if len(good) == 0 or good.any() else 1.0
        return RankingModel(np.zeros(width), np.ones(width), np.zeros(width), cut)
    centre, scale = features.mean(0), features.std(0) + 1e-6
    x = (features - centre) / scale
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    rng = np.random.default_rng(seed)
    pairs = PAIRS_PER_DOCUMENT * max(len(winners), len(losers))
    difference = x[rng.choice(winners, pairs)] - x[rng.choice(losers, pairs)]
    weights = np.zeros(width)
    for _ in range(steps):  # Newton's method on the ridge-penalised logistic loss
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        gradient = difference.T @ wrong / pairs - ridge * weights
        curvature = (difference * (wrong * (1 - wrong))[:, None]).T @ difference / pairs + ridge * np.eye(width)
        step = np.linalg.solve(curvature, gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    latent = x @ weights
    share = np.where(good, (1 - poor_share) / good.sum(), poor_share / (~good).sum())
    order = np.argsort(latent)
    at = min(int(np.searchsorted(np.cumsum(share[order]), poor_share)), len(order) - 2)
    return RankingModel(centre, scale, weights, float(latent[order[at:at + 2]].mean()))


def train_ranking(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RankingModel:
    """Fit on at most ``max_labelled`` documents of each class, those with the smallest hash of their id.

    ``labels`` holds doc_id and quality (1 good, 0 poor; others are ignored).
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for q in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # ids of at most 2 * max_labelled documents

    def features(batches):
        for batch in batches:
            values = [text_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array(values, pa.list_(pa.float64()))], names=["quality", "features"]
            )

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("quality", "text")
    rows = rows.mapInArrow(features, "quality int, features array<double>").collect()
    x = np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES))
    poor_share = counts.get(0, 0) / max(sum(counts.values()), 1)
    return fit_ranking(x, np.array([r["quality"] == 1 for r in rows], bool), poor_share)


def scored(docs: DataFrame, model: RankingModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every document, from its whole text."""

    def score(batches):
        for batch in batches:
            x = np.array([text_features(t) for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its score, whether it counts as good, and whether its label was held out of the fit.

    One id in five is held out, by the remainder of the id's CRC-32.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    model = train_ranking(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted")
    )
