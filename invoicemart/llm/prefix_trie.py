"""The tree of shared openings of conversations, and what storing each opening once saves.

Every sequence of first turns that occurs is a node. To sum over subtrees of any depth, an
arc enters and an arc leaves each node; together they form a tour around the tree (Euler
tour). The arcs are put in the tour's order, values are added up along it, and a subtree's
sum is the difference between its last and its first arc. No task follows a branch or holds
a node's children, so neither deep nor wide trees need much memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicemart.llm.ordered import list_places, running_totals
from invoicemart.llm.storage import stage

NODE = ["depth", "a", "b"]  # a and b: two hashes of the turns from the start to the node
CHILDREN_TOGETHER = 10_000  # of one node, in one task
IDS_TOGETHER = 5000


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with position, from 1 on in each conversation.

    The order is that of turn, NULL first, then role and text, whose NULLs become empty.
    Rows without conv_id are left out, and so are other columns.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    known = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint"), "turn", *text)
    counted = known.withColumn("position", F.lit(1).cast("bigint"))
    return running_totals(counted, ["turn", "role", "text"], ["position"], within=["conv_id"])


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the node it leads to, the hashes of the node before, and its length."""
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(name) for seed, name in enumerate("ab")]
    short = turns.select(
        "conv_id", F.col("turn").isNotNull().cast("bigint").alias("has_turn"), "turn", *hashes,
        F.char_length("text").cast("bigint").alias("chars"), F.lit(1).cast("bigint").alias("depth"),
    )
    placed = running_totals(short, ["has_turn", "turn", "a", "b"], ["depth"], within=["conv_id"])
    own = [F.xxhash64(F.lit(seed), "depth", "a", "b").alias(f"own_{name}") for seed, name in enumerate("ab")]
    keyed = placed.select("conv_id", "depth", "chars", *own).withColumns({name: F.col(f"own_{name}") for name in "ab"})
    found = running_totals(keyed, ["depth"], ["a", "b"], within=["conv_id"], combine=np.bitwise_xor)
    before = [F.col(name).bitwiseXOR(F.col(f"own_{name}")).alias(f"up_{name}") for name in "ab"]
    return stage(found.select("conv_id", *NODE, *before, "chars"), "prefixes")


def _numbered_nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes, numbered from 1 (the root) so that a node's children follow each other."""
    zero = F.lit(0).cast("bigint")
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    nodes = prefixes.groupBy(*NODE, "up_a", "up_b").agg(*members, F.max("chars").alias("chars"))
    names = [*NODE, "up_a", "up_b", "chars"]
    root = conversations.agg(*members).where("n_convs > 0").withColumns({name: zero for name in names})
    counted = nodes.unionByName(root).withColumn("number", F.lit(1).cast("bigint"))
    numbered = stage(running_totals(counted, ["depth", "up_a", "up_b", "conv_id"], ["number"]), "nodes")
    children = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    families = children.agg(F.min("number").alias("first_child"), F.count("*").alias("n_children"))
    tree = numbered.join(families, NODE, "left")
    return stage(tree.withColumn("n_children", F.coalesce("n_children", zero)), "tree")


def _enter(number: Column) -> Column:
    return number * 2


def _leave(number: Column) -> Column:
    return number * 2 + 1


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs into and out of every node, each with the one that follows it."""
    number = F.col("number")
    last_child = F.col("first_child") + F.col("n_children") - 1
    last = tree.where("n_children > 0").select(last_child.alias("number"), number.alias("parent"))
    down = F.when(F.col("n_children") > 0, _enter(F.col("first_child"))).otherwise(_leave(number))
    after = F.when(F.col("parent").isNotNull(), _leave(F.col("parent"))).when(F.col("depth") > 0, _enter(number + 1))
    entering = tree.select(_enter(number).alias("arc"), down.alias("next"))
    return entering.unionByName(tree.join(last, "number", "left").select(_leave(number).alias("arc"), after.alias("next")))


def _subtree_sums(tree: DataFrame) -> DataFrame:
    """For each node the leaves of its subtree and the text that its nodes save."""
    zero = F.lit(0).cast("bigint")
    entering = F.col("arc") % 2 == 0
    saved = (F.col("n_convs") - 1) * F.col("chars")
    values = tree.select(
        "number", (F.col("n_children") == 0).cast("bigint").alias("leaf"), saved.alias("saved")
    )
    arcs = list_places(_tour(tree)).withColumn("number", F.floor(F.col("arc") / 2).cast("bigint")).join(values, "number")
    along = arcs.select(
        "number",
        "place",
        entering.alias("entering"),
        *(F.when(entering, F.col(name)).otherwise(zero).alias(name) for name in ("leaf", "saved")),
        *(F.when(entering, F.col(name)).otherwise(zero).alias(f"own_{name}") for name in ("leaf", "saved")),
    )
    summed = running_totals(along, ["place"], ["leaf", "saved"])

    def between(name: str) -> Column:
        return F.sum(F.when(F.col("entering"), F.col(f"own_{name}") - F.col(name)).otherwise(F.col(name)))

    return summed.groupBy("number").agg(between("leaf").alias("n_leaves"), between("saved").alias("saved_tokens"))


def _parents(tree: DataFrame) -> DataFrame:
    """The parent's conv_id of each node; the children of one node are looked up block by block."""
    first, last = F.col("first_child"), F.col("first_child") + F.col("n_children") - 1
    blocks = F.explode(F.sequence(F.floor(first / CHILDREN_TOGETHER), F.floor(last / CHILDREN_TOGETHER)))
    parents = tree.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), blocks.alias("block")
    )
    return tree.withColumn("block", F.floor(F.col("number") / CHILDREN_TOGETHER)).join(parents, ["depth", "up_a", "up_b", "block"], "left")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ascending conversations of one node after another, joined to texts of bounded length."""
    for batch in batches:
        columns = [batch.column(name).to_numpy() for name in (*NODE, "conv_id")]
        keys = np.stack([*columns[:3], np.arange(len(columns[3])) // IDS_TOGETHER])
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))[: len(columns[3])]
        texts = [",".join(map(str, part)) for part in np.split(columns[3], first[1:])][: len(first)]
        arrays = [*(pa.array(column[first]) for column in columns), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, [*NODE, "conv_id", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas, without ever holding all of them."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{name: [value] for name, value in zip(NODE, node)}, "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for *key, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    yield finished()
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield finished()


def _ends(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each node at which conversations end, the digest of their ascending identifiers."""
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    zero = F.lit(0).cast("bigint")
    ends = conversations.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(F.col(f"last.{n}"), zero).alias(n) for n in NODE))
    order = [*NODE, "conv_id"]
    joined = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _join_ids, "depth bigint, a bigint, b bigint, conv_id bigint, ids string"
    )
    return joined.repartition(*NODE).sortWithinPartitions(*order).mapInArrow(
        _digest_ids, "depth bigint, a bigint, b bigint, ends_sha256 string"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role, text), from the root without turns.

    ``turns`` has conv_id, turn, role and text, ordered by turn, NULL first; turns that share
    their number follow each other in an order that depends only on their content. NULL role
    or text count as empty. ``conversations`` (conv_id) adds conversations without turns.
    Rows without conv_id and other columns are ignored. Without conversations the result is
    empty.

    Returns conv_id, the smallest conversation that begins with the sequence, which together
    with depth identifies the node; parent_conv_id; n_convs, conversations that begin with
    it; n_children; n_leaves and saved_tokens of its subtree, the characters that are not
    stored again when every node's last turn is stored once; and ends_sha256, a digest of
    the conversations that end there.
    """
    known = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")),
    )
    prefixes = _prefixes(known)
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null"))
    ids = stage(ids.distinct(), "conversations")
    tree = _numbered_nodes(prefixes, ids)
    result = _parents(tree).join(_subtree_sums(tree), "number").join(_ends(prefixes, ids), NODE, "left")
    return result.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
