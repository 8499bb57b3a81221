"""Ranked search of a corpus for many queries at once, with bounds from vector lengths.

A document is a vector of impacts, one for each query term it holds: how much the term's
occurrences count, given the document's length. A query is a vector of term weights, and the
score is their inner product. Documents are ordered by the length of their vectors and cut
into buckets. By the Cauchy-Schwarz inequality a bucket whose longest vector is too short for a
query's best results is left out; inside a bucket the query's strongest coordinates bound each
document's score, and only what is left is scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table, stage

BUCKET_DOCS = 1024
LEAD_DOCS = 200  # the longest vectors of each batch, searched first so that all tasks start with a floor
QUERY_BYTES = 1 << 25  # of query texts that are answered in one pass over the documents
STRONG_SHARE = 0.7  # of a query's squared length, held by its strongest coordinates
DOCS_AT_ONCE = 500
COUNTED = "doc_id bigint, terms_in_all bigint, terms array<int>, times array<bigint>"
MATCHES = "item int, item_id bigint, doc_id bigint, score bigint"
# Each byte in lower case if it belongs to a term (digits, letters, all beyond ASCII), else a blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; only A-Z are lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Query:
    """One query's distinct terms, as numbers in ascending order, and their weights."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    floor: int = 1  # lowest score that can still enter the results

    def weigh(self, weight_of: np.ndarray) -> None:
        known = weight_of[self.terms]
        self.terms, self.weights = self.terms[known > 0], known[known > 0]
        self.length = math.sqrt(self.weights.sum())
        falling = np.argsort(-self.weights, kind="stable")
        held = np.cumsum(self.weights[falling])
        self.strong = np.zeros(len(self.terms), bool)
        self.strong[falling[: np.searchsorted(held, STRONG_SHARE * self.length**2) + 1]] = True
        self.rest = math.sqrt(self.weights[~self.strong].sum())


@dataclass
class Statistics:
    """Of the whole corpus: documents with terms, all their terms, and each term's weight."""

    documents: int
    terms: int
    weight_of: np.ndarray

    def length_factor(self, terms_in_all: int) -> int:
        return 100 - 90 + 90 * terms_in_all * self.documents // self.terms


def _count_terms(numbers: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each document holds each of the numbered terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(first, DOCS_AT_ONCE)
                sizes, ends, terms, times = [], [0], [], []
                for text in part.column("text"):
                    words = terms_of(text.as_py())
                    found = Counter(map(numbers.get, words))
                    found.pop(None, None)
                    sizes.append(len(words))
                    terms.extend(found)
                    times.extend(found.values())
                    ends.append(len(terms))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
                         for values, kind in ((terms, pa.int32()), (times, pa.int64()))]
                columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "terms_in_all", "terms", "times"])

    return count


class ImpactVectors:
    """The vectors of some documents, with their lengths.

    The inner product of weights and impacts is taken as that of the weights' roots and the
    impacts times those roots, which brings the two vectors closer to each other's direction.
    """

    def __init__(self, batch: pa.RecordBatch, statistics: Statistics):
        self.doc_ids = batch.column("doc_id").to_numpy()
        terms = batch.column("terms")
        self.row = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
        self.term = terms.flatten().to_numpy()
        times = batch.column("times").flatten().to_numpy()
        factors = [statistics.length_factor(size) for size in batch.column("terms_in_all").to_pylist()]
        factor = np.array(factors, np.int64)[self.row]
        self.impact = 1_000_000_000 * times // (1000 * times + 8 * factor)
        self.square = statistics.weight_of[self.term] * self.impact.astype(float) ** 2
        self.length = np.sqrt(np.bincount(self.row, self.square, batch.num_rows))

    def buckets(self) -> Iterator[Bucket]:
        """Up to BUCKET_DOCS documents each, from the longest vectors to the shortest."""
        falling = np.argsort(-self.length, kind="stable")
        place = np.empty_like(falling)
        place[falling] = np.arange(len(falling))
        place = place[self.row]
        entries = np.lexsort((self.term, place // BUCKET_DOCS))
        ends = np.searchsorted(place[entries] // BUCKET_DOCS, np.arange(len(falling) // BUCKET_DOCS + 2))
        for number, first in enumerate(range(0, len(falling), BUCKET_DOCS)):
            docs, own = falling[first : first + BUCKET_DOCS], entries[ends[number] : ends[number + 1]]
            columns = (self.term[own], place[own] - first, self.impact[own], self.square[own])
            yield Bucket(self.doc_ids[docs], self.length[docs], *columns)


@dataclass
class Bucket:
    """Documents of similar length, and the places of each term in them, in order of term."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    term: np.ndarray
    doc: np.ndarray
    impact: np.ndarray
    square: np.ndarray

    def possible(self, query: Query, doc: np.ndarray, gain: np.ndarray, square: np.ndarray) -> np.ndarray:
        """Which documents may reach the query's floor, by their places of its strongest terms.

        What those terms don't tell is at most the product of the lengths left on both sides.
        """
        size = len(self.doc_ids)
        left = self.lengths**2 * (1 + 1e-9) - np.bincount(doc, square, size)
        bound = np.bincount(doc, gain, size) + query.rest * np.sqrt(np.maximum(left, 0))
        return bound * (1 + 1e-9) >= query.floor

    def matches(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers and scores of the documents that reach the query's floor."""
        first, end = np.searchsorted(self.term, query.terms), np.searchsorted(self.term, query.terms, "right")
        counts = end - first
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        doc, gain = self.doc[at], np.repeat(query.weights, counts) * self.impact[at]
        strong = np.repeat(query.strong, counts)
        wanted = self.possible(query, doc[strong], gain[strong], self.square[at[strong]])[doc]
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(scores, doc[wanted], gain[wanted])
        found = np.flatnonzero(scores >= query.floor)
        return self.doc_ids[found], scores[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(queries: list[Query], statistics: Statistics, k: int):
    """The k best documents of a task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for bucket in ImpactVectors(batch, statistics).buckets():
                longest = bucket.lengths[0] * (1 + 1e-9)
                live = [i for i, query in enumerate(queries) if query.length * longest >= query.floor]
                if not live:
                    break  # the vectors that follow are shorter still
                for i in live:
                    found = bucket.matches(queries[i])
                    if len(found[0]):
                        best[i] = _best(*map(np.concatenate, zip(best[i], found)), k)
                        if len(best[i][0]) == k:
                            queries[i].floor = max(queries[i].floor, int(best[i][1][-1]))
        for i, (ids, scores) in enumerate(best):
            columns = [pa.array([i] * len(ids), pa.int32()), pa.array([queries[i].item_id] * len(ids), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids), pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    return search


def _longest(statistics: Statistics):
    """The documents of each batch with the longest vectors."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = ImpactVectors(batch, statistics).length
            yield batch.take(pa.array(np.argsort(-length, kind="stable")[:LEAD_DOCS]))

    return measure


def _answer(docs: DataFrame, items: list, k: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    queries = []
    for item in items:
        terms = {numbers.setdefault(term, len(numbers)) for term in terms_of(item.text)}
        queries.append(Query(item.item_id, np.array(sorted(terms), np.int64)))

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    counted = stage(texts.mapInArrow(_count_terms(numbers), COUNTED), "term-counts")
    total = counted.agg(F.count_if(F.col("terms_in_all") > 0).alias("documents"), F.sum("terms_in_all").alias("terms")).first()
    weight_of = np.zeros(len(numbers), np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight_of[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holders + 1)))
    statistics = Statistics(total.documents, total.terms or 1, weight_of)
    for query in queries:
        query.weigh(weight_of)

    named = counted.where("doc_id is not null")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")

    def ranked(candidates: DataFrame) -> DataFrame:
        found = candidates.mapInArrow(_search(queries, statistics, k), MATCHES)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    for item, lowest in ranked(named.mapInArrow(_longest(statistics), COUNTED)).where(F.col("rank") == k).select("item", "score").collect():
        queries[item].floor = lowest
    return ranked(named)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each of ``items`` (item_id, text) best.

    Rare terms count more, repeated ones ever less, and long documents less than short ones.
    Returns item_id, rank (from 1), doc_id and score, only scores above 0, and equal scores by
    doc_id. A NULL text has no terms. Rows repeated in ``docs`` are documents each; those
    without doc_id count in the statistics but are not listed. Rows repeated in ``items`` are
    answered once; an item_id with several texts is answered for each, with ranks from 1 on.
    Other columns are ignored, and an empty table gives an empty result.

    Queries are answered in blocks of about QUERY_BYTES of text, each with one pass over all
    documents, so what a task holds of them does not grow with their number.
    """
    asked = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    answers = [_answer(docs, asked.where(block == number).collect(), k) for number in range(blocks)]
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find where a benchmark leaked into the corpus."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
