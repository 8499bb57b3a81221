"""Trees of shared openings against a plain loop over all prefixes, and running totals in parts."""

import hashlib
import random
from itertools import accumulate

import numpy as np

from invoicemart.llm import ordered, prefix_trie


def nodes_by_loop(conversations):
    """The expected rows from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(o[:-1] == other for o in members if o)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


def trie(spark, conversations):
    """Runs the operator over shuffled rows with further columns whose names it uses itself."""
    rows = [(c, t, role, text, 0, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int, number string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return [tuple(row) for row in prefix_trie.prefix_trie(turns, ids).collect()]


def made_up_conversations():
    rng = random.Random(2)
    found = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", ""])) for _ in range(rng.randint(0, 6))] for c in range(120)}
    found[500] = [("user", "hi")] * 400
    return found


def test_equals_a_loop_over_prefixes(spark, monkeypatch):
    conversations = made_up_conversations()
    expected = nodes_by_loop(conversations)
    for links, ids, children in ((50_000, 5000, 10_000), (40, 3, 2)):
        monkeypatch.setattr(ordered, "LINKS_TOGETHER", links)
        monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", ids)
        monkeypatch.setattr(prefix_trie, "CHILDREN_TOGETHER", children)
        rows = trie(spark, conversations)
        assert len(rows) == len(expected) and set(rows) == expected


def test_no_turns_and_no_conversations(spark):
    assert trie(spark, {}) == []
    empty = hashlib.sha256(b"4,10").hexdigest()
    assert trie(spark, {10: [], 4: []}) == [(4, 0, None, 2, 0, 1, 0, empty)]


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, None), (1, 0, "a", "b"), (2, None, "", ""), (2, 3, "a", "b"), (2, 3, "a", "b"), (None, 1, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    expected = nodes_by_loop({1: [("", ""), ("a", "b")], 2: [("", ""), ("a", "b"), ("a", "b")]})
    assert {tuple(row) for row in prefix_trie.prefix_trie(turns).collect()} == expected
    assert sorted(r.position for r in prefix_trie.number_turns(turns).collect()) == [1, 1, 2, 2, 3]


def test_totals_of_one_group_in_many_ranges(spark):
    rng = random.Random(3)
    rows = [(1 if i < 5000 else i % 9, i, rng.randint(-(2**40), 2**40)) for i in range(8000)]
    table = spark.createDataFrame(rows, "g bigint, i bigint, v bigint").repartition(7)
    for combine in (np.add, np.bitwise_xor):
        found = ordered.running_totals(table, ["i"], ["v"], within=["g"], combine=combine).collect()
        expected = {}
        for group in range(9):
            own = [row for row in rows if row[0] == group]
            expected |= dict(zip((i for _, i, _ in own), accumulate((v for *_, v in own), lambda a, b: int(combine(a, b)))))
        assert {row.i: row.v for row in found} == expected
