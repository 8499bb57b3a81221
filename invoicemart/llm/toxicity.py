"""Toxicity scores from many weak voters, a label model and a linear classifier.

Voters are insults from a word list, terms that go with toxic ratings, and patterns of
style; the ratings themselves are one more, imperfect voter. A generative model of the
voters estimates how often each fires on toxic and on clean texts, and which voters repeat
each other and so count for less. Its beliefs about the sampled texts are the labels of a
linear classifier over the terms of a text, which scores all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table, stage
from invoicemart.llm.text_features import minimise, sigmoid

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 3000
MAX_VOTERS = 400
# How many standard deviations above its expected number of toxic texts a term must lie.
# Of a hundred thousand terms, few get there by chance.
LEAST_SURPLUS = 5.0
STEM_CHARS = 5
WORD = re.compile(r"\w+")
INSULTS = (
    "ass asshole bastard bitch clown coward creep crap cretin disgusting dumb dumbass failure filth fool freak "
    "garbage idiot idiots imbecile jerk liar loser losers lunatic moron morons parasite pathetic pig psycho "
    "retard scum shit slut stupid sucker trash ugly vermin whore worthless"
).split()
PATTERNS = {
    "pattern:second person insult": re.compile(rf"\byou(?:'re| are)?\s+(?:an?\s+|such\s+an?\s+)?(?:{'|'.join(INSULTS)})\b"),
    "pattern:threat": re.compile(r"\b(?:kill yourself|i will (?:kill|hurt|find) you|shut up|go to hell)\b"),
}


def terms_of(text: str | None) -> set[str]:
    """The different words of a text, its words' stems (marked by ``*``) and matched patterns."""
    lowered = (text or "").lower()
    words = set(WORD.findall(lowered))
    stems = {word[:STEM_CHARS] + "*" for word in words if len(word) > STEM_CHARS}
    patterns = {name for name, pattern in PATTERNS.items() if pattern.search(lowered)}
    return words | stems | patterns


def label_model(votes: np.ndarray, beliefs: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from the ``votes`` (texts by voters, 0 or 1).

    ``beliefs`` are the first guess. Each round estimates how often every voter fires on
    toxic and on clean texts, then the texts anew. A voter's say is divided by how
    strongly the others repeat it beyond what the texts explain.
    """
    for _ in range(rounds):
        toxic, clean = beliefs.sum() + 1e-9, (1 - beliefs).sum() + 1e-9
        on_toxic = (beliefs @ votes + 0.1) / (toxic + 1)
        on_clean = ((1 - beliefs) @ votes + 0.01) / (clean + 1)
        rest = votes - np.outer(beliefs, on_toxic) - np.outer(1 - beliefs, on_clean)
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        repeated = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum(1, (repeated**2).sum(axis=0))
        fired = say * (np.log(on_toxic) - np.log(on_clean))
        silent = say * (np.log1p(-on_toxic) - np.log1p(-on_clean))
        before, beliefs = beliefs, sigmoid(np.log(toxic / clean) + votes @ (fired - silent) + silent.sum())
        if np.abs(before - beliefs).max(initial=0) < 1e-4:
            break
    return beliefs


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & terms_of(text)
        return float(sigmoid(np.float64(self.bias + sum(self.weights[term] for term in sorted(found)))))


def train(docs: DataFrame, ratings: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``ratings`` (doc_id, toxic) cover.

    At most MAX_TRAINING_ROWS texts are used, chosen by a hash of their doc_id, and of
    their terms the MAX_TERMS that go with toxic ratings most clearly. Without ratings,
    the word list alone decides.
    """
    chosen = (
        ratings.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
    ).limit(MAX_TRAINING_ROWS)

    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sorted(terms_of(text)) for text in texts], dtype=object)

    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stage(rated.select("doc_id", F.col("toxic").cast("int").alias("toxic"), terms("text").alias("terms")), "terms")
    totals = sample.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).first()
    if not totals.toxic or totals.toxic == totals.texts:
        return ToxicityModel(dict.fromkeys(INSULTS, 4.0), -2.0)

    share = totals.toxic / totals.texts
    surplus = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    counted = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic"))
        .withColumn("surplus", surplus)
        .where(F.col("surplus") >= LEAST_SURPLUS)
        .orderBy(F.desc("surplus"), "term")
        .limit(MAX_TERMS)
    )
    mined = [row.term for row in counted.collect()]
    known = [term for term in [*INSULTS, *PATTERNS] if term not in mined]
    vocabulary = mined + known
    index = sample.sparkSession.createDataFrame(list(enumerate(vocabulary)), "place int, term string")
    hits = (
        sample.select("doc_id", "toxic", F.explode("terms").alias("term"))
        .join(F.broadcast(index), "term")
        .groupBy("doc_id", "toxic")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    rows = sample.select("doc_id", "toxic").join(hits.drop("toxic"), "doc_id", "left").orderBy("doc_id", "toxic").collect()
    present = np.zeros((len(rows), len(vocabulary)), np.float32)
    for at, row in enumerate(rows):
        present[at, row.places or []] = 1
    rating = np.array([row.toxic for row in rows], np.float64)

    voters = [*range(min(MAX_VOTERS, len(mined))), *range(len(mined), len(vocabulary))]
    votes = np.column_stack([present[:, voters], rating]).astype(np.float64)
    beliefs = label_model(votes, np.where(rating > 0, 0.95, 0.05))

    def gradient(at: np.ndarray) -> np.ndarray:
        error = (sigmoid(present @ at[:-1].astype(np.float32) + at[-1]) - beliefs) / len(beliefs)
        return np.append(present.T @ error.astype(np.float32) + 2e-5 * at[:-1], error.sum())

    found = minimise(gradient, np.zeros(len(vocabulary) + 1), steps=300, rate=0.1)
    return ToxicityModel(dict(zip(vocabulary, found[:-1].tolist())), float(found[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on) per row of ``docs``.

    NULL counts as the empty text and is scored like any other. Other columns are ignored.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype=float)

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
