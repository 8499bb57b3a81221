"""Exact search for the vectors with the highest inner product, with bounds from segments.

A vector is cut into segments, each described by its mean and deviation. For two vectors
these give a lower bound of their distance and so an upper bound of their inner product:
within a segment of m components the product is at most m * (mean * mean + deviation *
deviation). Few long segments are tried first, then more short ones; only vectors that
could still enter a query's best results are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from invoicemart.llm.storage import read_table

SEGMENTS = (4, 16)
BLOCK_VECTORS = 2048
SCALE = 256
EXACT_DOUBLE = 2.0**53
GOLDEN = 0.6180339887498949  # its multiples, less their whole parts, lie evenly between 0 and 1
BLOCK = "size int, part int, ids binary, digests binary, components binary"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that their inner product is the bound."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    parts = [vectors[:, a:b] for a, b in zip(edges[:-1], edges[1:])]
    columns = [np.sqrt(p.shape[1]) * p.mean(axis=1) for p in parts]
    columns += [np.sqrt(p.shape[1]) * p.std(axis=1) for p in parts]
    return np.stack(columns, axis=1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of whole-valued vectors, exact; those beyond 64 bits become the largest or smallest."""
    largest = (np.abs(a).max(initial=0.0) * np.abs(b).max(initial=0.0)) * max(1, a.shape[1])
    if largest < EXACT_DOUBLE:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    limits = np.iinfo(np.int64)
    return np.clip(whole(a).dot(whole(b).T), limits.min, limits.max).astype(np.int64)


class BestMatches:
    """The best results so far for one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.floor = np.full(len(ids), -np.inf)
        self.rows = np.zeros((0, 3), np.int64)  # query's position, score, identifier

    def _compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.vectors, vectors)
        query, other = np.nonzero((scores >= self.floor[:, None]) & (self.ids[:, None] != ids[None, :]))
        if len(query) == 0:
            return
        rows = np.concatenate([self.rows, np.stack([query, scores[query, other], ids[other]], axis=1)])
        rows = rows[np.lexsort((rows[:, 2], ~rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        self.rows = rows[np.arange(len(rows)) - first < self.k]
        last = np.flatnonzero(np.arange(len(self.rows)) - np.searchsorted(self.rows[:, 0], self.rows[:, 0]) == self.k - 1)
        self.floor[self.rows[last, 0]] = self.rows[last, 1]

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block of candidates into account."""
        seed = min(len(ids), 16 * self.k) if np.isneginf(self.floor).any() else 0
        if seed:
            self._compare(ids[:seed], vectors[:seed])
            ids, vectors = ids[seed:], vectors[seed:]
        for queries, segments in zip(self.levels, SEGMENTS):
            if len(ids):
                bounds = queries @ segment_statistics(vectors, segments).T
                slack = 1e-9 * np.abs(bounds).max(initial=0.0) + 1e-6  # rounding never excludes a match
                possible = (bounds + slack >= self.floor[:, None]).any(axis=0)
                ids, vectors = ids[possible], vectors[possible]
        if len(ids):
            self._compare(ids, vectors)


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rounded vectors in blocks of one vector size; unusable vectors are left out.

    Each task deals its blocks out to the ``parts`` in turn, and the tasks begin at parts far
    from each other, so that all parts get about equally many, whatever the identifiers.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = int(TaskContext.get().partitionId() * GOLDEN % 1 * parts)
        for batch in batches:
            by_size: dict[int, list] = {}
            for vec_id, digest, values in zip(batch["vec_id"], batch["digest"], batch["embedding"]):
                values = None if values is None else np.asarray(values, np.float64)
                if values is not None and np.isfinite(values).all():
                    by_size.setdefault(len(values), []).append((vec_id, digest, np.floor(SCALE * values)))
            rows = []
            for size, found in by_size.items():
                for at in range(0, len(found), BLOCK_VECTORS):
                    ids, digests, values = zip(*found[at : at + BLOCK_VECTORS])
                    part = (part + 1) % parts
                    keys = (np.array(column, np.int64).tobytes() for column in (ids, digests))
                    rows.append((size, part, *keys, np.stack(values).tobytes()))
            yield pd.DataFrame(rows, columns=["size", "part", "ids", "digests", "components"])

    keyed = vectors.select(F.col("vec_id").cast("bigint"), F.xxhash64("embedding").alias("digest"), "embedding")
    return keyed.where("vec_id is not null").mapInPandas(pack, BLOCK)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each vector of ``queries`` the ``k`` others of ``vectors`` with the highest score.

    Both have vec_id and embedding (array of numbers). Components x count as floor(256 x);
    the score is the inner product; ties go to the smaller vec_id. Vectors that are NULL
    or hold a NULL or non-finite component take no part, nor do rows without vec_id;
    vectors of different sizes do not match; a query never matches its own vec_id. Rows
    repeated in ``vectors`` are candidates each. Rows repeated in ``queries`` are answered
    once; a vec_id with different vectors there is answered once for each of them, with
    ranks from 1 on. Returns query_id, rank, vec_id and score; all candidates if there are
    fewer than ``k``.

    The candidates are dealt out once, in blocks; each part of them meets every block of
    queries, one pair of blocks at a time.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = _blocks(vectors, parts)
    asked = _blocks(queries.select("vec_id", "embedding").distinct(), 1).select(
        "size",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.col("ids").alias("query_ids"),
        F.col("digests").alias("query_digests"),
        F.col("components").alias("query_components"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def report(best: BestMatches) -> pd.DataFrame:
            query, score, other = best.rows.T
            return pd.DataFrame({"query_id": best.ids[query], "digest": digests[query], "vec_id": other, "score": score})

        block, best, digests = None, None, None
        for batch in batches:
            for row in batch.itertuples():
                if (row.query_ids, row.query_digests) != block:
                    if best:
                        yield report(best)
                    block, ids = (row.query_ids, row.query_digests), np.frombuffer(row.query_ids, np.int64)
                    digests = np.frombuffer(row.query_digests, np.int64)
                    best = BestMatches(ids, np.frombuffer(row.query_components).reshape(len(ids), row.size_), k)
                ids = np.frombuffer(row.ids, np.int64)
                best.add(ids, np.frombuffer(row.components).reshape(len(ids), row.size_))
        if best:
            yield report(best)

    # Merged by part: Spark takes the queries for as small as they are before each part gets a copy, and would broadcast them all.
    found = (
        asked.hint("merge").join(candidates.drop("digests"), ["size", "part"])
        .withColumnRenamed("size", "size_")
        .mapInPandas(search, "query_id bigint, digest bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_matches_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of the embeddings table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)
