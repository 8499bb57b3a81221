"""Ranked search against scoring every document for every query."""

import math
import random
import re

import numpy as np
import pyarrow as pa

from invoicemart.llm import ranked_search
from tests.llm.odd_rows import documents, prose, texts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def all_scores(docs, items, k):
    """Every document's score for every item, straight from the formula."""
    found = [(i, TERM.findall((text or "").translate(UPPER))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, terms in found if terms), sum(len(terms) for _, terms in found)
    rows = []
    for item_id, text in set(items):
        scores = []
        wanted = set(TERM.findall((text or "").translate(UPPER)))
        holders = {term: sum(term in terms for _, terms in found) for term in wanted}
        for doc_id, terms in found:
            score = 0
            for term in wanted & set(terms):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                m = 10 + 90 * len(terms) * n_docs // n_terms
                score += weight * (10**9 * terms.count(term) // (1000 * terms.count(term) + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def answers(spark, docs, items, k):
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    return sorted(map(tuple, ranked_search.ranked_documents(documents(spark, docs), asked, k).collect()), key=str)


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCS", 7)
    monkeypatch.setattr(ranked_search, "LEAD_DOCS", 20)
    rng = random.Random(4)
    docs = texts() + [(100 + i, prose(i, rng.choice([3, 20, 200]))) for i in range(150)]
    items = [(i, prose(i, 15)) for i in range(12)] + [(12, None), (13, ""), (14, "É ONE é"), (14, "one"), (0, prose(0, 15)), (None, "identifier")]
    for k in (1, 10):
        assert answers(spark, docs, items, k) == all_scores(docs, items, k)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    assert answers(spark, docs, items, 3) == all_scores(docs, items, 3)


def test_copies_tie_by_identifier(spark):
    docs = [(i, "the same words") for i in range(30, 0, -1)] + [(i, "others") for i in range(100, 300)]
    assert [row[2] for row in sorted(answers(spark, docs, [(1, "same")], 10), key=lambda row: row[1])] == list(range(1, 11))


def test_no_rows(spark):
    assert answers(spark, [], [(1, "a")], 3) == []
    assert answers(spark, [(1, "a")], [], 3) == []


def test_bounds_leave_out_most_documents():
    """Documents that share only a query's common terms are not scored for it."""
    rng = np.random.default_rng(1)
    rows = [rng.choice(1000, 30, replace=False) for _ in range(600)] + [np.arange(30)] * 10
    batch = pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(range(610)),
            "terms_in_all": pa.array([30] * 610),
            "terms": pa.array([list(row) for row in rows], pa.list_(pa.int32())),
            "times": pa.array([[1] * 30] * 610, pa.list_(pa.int64())),
        }
    )
    statistics = ranked_search.Statistics(610, 610 * 30, np.full(1000, 3000))
    query = ranked_search.Query(1, np.arange(30))
    query.weigh(statistics.weight_of)
    query.floor = 20 * 3000 * (10**9 // 1800)
    (bucket, *_) = ranked_search.ImpactVectors(batch, statistics).buckets()
    doc, gain = bucket.doc[bucket.term < 22], 3000 * bucket.impact[bucket.term < 22]
    possible = bucket.possible(query, doc, gain, bucket.square[bucket.term < 22])
    assert set(range(600, 610)) <= set(bucket.doc_ids[possible]) and possible.sum() < 30
