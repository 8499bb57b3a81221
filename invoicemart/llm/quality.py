"""Quality of texts by ordinal regression on graded ratings.

All grades share one set of weights over hashed byte n-grams; ordered thresholds cut the
weighted sum into grades. The model gives a text's expected grade and the probability that
its grade reaches a wanted one, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table
from invoicemart.llm.text_features import FEATURES, collect_profiles, minimise, ngram_profile, sigmoid

MAX_TRAINING_ROWS = 6000
LEAST_PROBABILITY = 0.5


@dataclass
class OrdinalModel:
    grades: np.ndarray  # in ascending order
    weights: np.ndarray
    thresholds: np.ndarray  # one between each two neighbouring grades, ascending

    def tails(self, text: str) -> np.ndarray:
        """Probability that the text reaches each grade but the lowest."""
        return sigmoid(ngram_profile(text) @ self.weights - self.thresholds)

    def expected(self, tails: np.ndarray) -> float:
        return float(self.grades[0] + (np.diff(self.grades) * tails).sum())


def fit(profiles: np.ndarray, ratings: np.ndarray) -> OrdinalModel:
    """Cumulative-link model of ``ratings``; steps between thresholds stay positive."""
    grades = np.unique(ratings).astype(float)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(FEATURES), np.zeros(0))
    above = (ratings[:, None] > grades[None, :-1]).astype(float)
    level = above.sum(axis=1).astype(int)
    rows = np.arange(len(ratings))

    def thresholds(free: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, free = at[:FEATURES], at[FEATURES:]
        margins = (profiles @ weights.astype(np.float32))[:, None] - thresholds(free)
        tails = np.pad(sigmoid(margins), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slopes = tails * (1 - tails)  # of the tail probability by its margin
        share = np.maximum(tails[rows, level] - tails[rows, level + 1], 1e-12) * len(ratings)
        by_margin = np.zeros_like(tails)
        by_margin[rows, level] -= slopes[rows, level] / share
        by_margin[rows, level + 1] += slopes[rows, level + 1] / share
        by_margin = by_margin[:, 1:-1]
        by_weight = profiles.T @ by_margin.sum(axis=1).astype(np.float32) + 1e-6 * weights
        by_threshold = -by_margin.sum(axis=0)
        by_free = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        return np.concatenate([by_weight, by_free])

    found = minimise(gradient, np.zeros(FEATURES + len(grades) - 1), steps=150, rate=0.2)
    return OrdinalModel(grades, found[:FEATURES], thresholds(found[FEATURES:]))


def train(docs: DataFrame, ratings: DataFrame, grade: str) -> OrdinalModel:
    """Fit on the texts of ``docs`` that ``ratings`` (doc_id and the column ``grade``) cover.

    At most MAX_TRAINING_ROWS texts are used, chosen by a hash of their doc_id.
    """
    chosen = (
        ratings.where(F.col(grade).isNotNull())
        .select("doc_id", F.col(grade).cast("double").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(MAX_TRAINING_ROWS)
    )
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(*collect_profiles(sample, F.col("text"), "grade"))


def rate(model: OrdinalModel, least_grade: float):
    """Column function of a text: its expected grade, and the probability of ``least_grade`` or more.

    NULL counts as the empty text. A model that has seen one grade expects that grade; one
    that has seen none gives NULL for both.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def rated(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                if len(model.grades) == 0:
                    rows.append((None, None))
                    continue
                tails = model.tails(text or "")
                reached = np.concatenate([[1.0], tails, [0.0]])[np.searchsorted(model.grades, least_grade)]
                rows.append((model.expected(tails), float(reached)))
            yield pd.DataFrame(rows, columns=["expected_grade", "tail_probability"], dtype=float)

    return rated


def drop_low_quality(docs: DataFrame, ratings: DataFrame, grade: str = "quality", least_grade: float = 1) -> DataFrame:
    """The rows of ``docs`` that reach ``least_grade`` with at least even odds, all columns as they were.

    Without any usable rating every row stays.
    """
    rated = rate(train(docs, ratings, grade), least_grade)
    reached = F.coalesce(rated("text")["tail_probability"], F.lit(1.0))
    return docs.where(reached >= LEAST_PROBABILITY)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    rated = rate(train(docs, read_table(spark, data_dir, "labels"), "quality"), least_grade=1)
    found = docs.select("doc_id", rated("text").alias("r")).select("doc_id", "r.*")
    kept = F.coalesce(F.col("tail_probability"), F.lit(1.0)) >= LEAST_PROBABILITY
    return found.withColumn("kept", kept)
