"""Language identification with error-correcting output codes.

Each language has a codeword. For each bit of the code a binary classifier over byte
n-grams predicts the bit; the language whose codeword has the smallest loss, weighted by
how reliable each classifier is, wins. A text between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table
from invoicemart.llm.text_features import FEATURES, collect_profiles, minimise, ngram_profile, sigmoid

ROWS_PER_LANGUAGE = 500
MAX_TRAINING_ROWS = 8000
UNDETERMINED = "und"
CODE_BITS = 31
# Below this lead over the second language a prediction counts as ambiguous.
CLEAR_LEAD = 0.2
LETTER = regex.compile(r"\p{L}")


def codewords(languages: int, bits: int = CODE_BITS) -> np.ndarray:
    """One row of -1 and 1 per language, rows far apart from each other.

    Up to five languages take every way to split them in two; more take random splits,
    the best of several draws.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = [s for s in product((-1, 1), repeat=languages) if s[0] == 1 and -1 in s]
        return np.array(splits, float).T
    rng = np.random.default_rng(0)
    draws = [rng.choice((-1.0, 1.0), (languages, bits)) for _ in range(200)]
    return min(draws, key=lambda code: (code @ code.T - 2 * bits * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # a codeword per language
    weights: np.ndarray  # a column per bit; the last row is the bias
    reliability: np.ndarray  # how much each bit counts

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of each language's codeword."""
        return (np.logaddexp(0, -self.code * margins) * self.reliability).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the decision is ambiguous."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, False
        losses = self.losses(ngram_profile(text.lower()) @ self.weights[:-1] + self.weights[-1])
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(shares.argmax())
        lead = shares[best] - np.delete(shares, best).max(initial=0.0)
        return self.languages[best], float(shares[best]), bool(lead < CLEAR_LEAD)


def train(examples: DataFrame) -> LanguageModel:
    """Fit the bit classifiers on ``examples`` (doc_id, text, lang).

    Of each language about ROWS_PER_LANGUAGE texts are used, of all together at most
    MAX_TRAINING_ROWS, chosen by a hash of their doc_id. Where those are too few for all, every
    language gives equally many, as far as it has them. Rows without text or language are left out.
    """
    known = examples.where("text is not null and lang is not null").select("doc_id", "lang")
    share = known.groupBy("lang").agg((F.lit(ROWS_PER_LANGUAGE) / F.count("*")).alias("share"))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31))
    ids = (
        known.join(share, "lang")
        .where(spot < F.col("share") * (1 << 31))
        .orderBy(spot / F.col("share"), "doc_id", "lang")  # about the row's place within its language
        .limit(MAX_TRAINING_ROWS)
        .select("doc_id", "lang")
    )
    sample = examples.select("doc_id", "lang", "text").join(F.broadcast(ids), ["doc_id", "lang"])
    profiles, labels = collect_profiles(sample, F.lower("text"), "lang")
    languages = sorted(set(labels.tolist()))
    code = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((FEATURES + 1, 1)), np.ones(1))
    bits = code[np.searchsorted(languages, labels)]

    def gradient(weights: np.ndarray) -> np.ndarray:
        margins = profiles @ weights[:-1].astype(np.float32) + weights[-1]
        slope = -bits * sigmoid(-bits * margins) / len(bits)
        return np.vstack([profiles.T @ slope.astype(np.float32) + 1e-5 * weights[:-1], slope.sum(axis=0)])

    weights = minimise(gradient, np.zeros((FEATURES + 1, code.shape[1])), steps=60, rate=0.3)
    right = ((profiles @ weights[:-1] + weights[-1]) * bits > 0).mean(axis=0)
    return LanguageModel(languages, code, weights, np.maximum(0.0, 2 * right - 1) + 1e-6)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for each row of ``docs`` (doc_id, text).

    NULL texts and texts without a letter are ``und`` with score 0, as is everything if the
    model has seen no language. Other columns are ignored.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [model.predict(text) for text in texts]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
