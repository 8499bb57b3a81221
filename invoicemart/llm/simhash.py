"""Near-duplicate detection with SimHash fingerprints and one-wildcard signatures.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
one of their halves. Each half is therefore stored 32 times, each time without one of its
bits: halves that are equal or differ in one bit then share a stored value, and an
equality join finds them. Cutting into four parts that must match exactly would need fewer
copies, but parts of 16 bits match by chance far too often in a large corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.components import connected_components
from invoicemart.llm.storage import read_table, rows_with_keys, stage

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
BYTE_LANES = np.uint64(0x0101010101010101)


def count_set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)  # the sum of 255 bits fits in a byte
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & BYTE_LANES, starts)
        counts[:, shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the whole text as a signed 64-bit number; 0 if it has no words.

    A-Z are lower-cased; words are what ASCII white space separates. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, 42) for shingle in shingles], np.uint64)
    majority = count_set_bits(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key (a hash that tells rows of one doc_id apart) and fingerprint of each row."""

    @F.pandas_udf("bigint")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), of_texts("text").alias("fingerprint"))


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of fingerprints that differ in at most three bits, each pair once."""
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    signatures = [
        F.shiftleft(F.lit(half * 32 + bit).cast("bigint"), 32).bitwiseOR(value.bitwiseAND(0xFFFFFFFF ^ (1 << bit)))
        for half, value in enumerate((low, high))
        for bit in range(32)
    ]
    index = distinct.select("fingerprint", F.explode(F.array(*signatures)).alias("signature"))
    # Spark takes the index for as small as the fingerprints, which a driver could hold; the index is 64 times as long.
    a, b = index.alias("a").hint("merge"), index.alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    low_differ, high_differ = differ.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(differ, 32)
    # Of the signatures that a pair shares, the first is the one that counts.
    shared = F.shiftright("a.signature", 32)
    differing = F.when(F.bit_count(low_differ) <= 1, low_differ).otherwise(high_differ)
    half = F.when(F.bit_count(low_differ) <= 1, 0).otherwise(32)
    first = half + F.when(differing == 0, 0).otherwise(F.bit_count(differing - 1))
    return a.join(
        b,
        (F.col("a.signature") == F.col("b.signature"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(differ) <= MAX_DIFFERING_BITS)
        & (shared == first),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most three bits.

    Returns doc_id, text_key (a hash of the text), fingerprint (bigint) and component_id, the
    smallest doc_id that links reach, for each row of ``docs``. NULL, empty and blank texts have fingerprint 0 and
    are linked like any other. Other columns are ignored; repeated rows are answered
    each; an empty table gives an empty result.
    """
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    roots = connected_components(close_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    answer = linked.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(answer, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the row of the smallest doc_id of each group, all columns as they were."""
    kept = near_duplicates(docs, shingle_words).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return rows_with_keys(docs, {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}, kept)


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, fingerprints as 16 hex digits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
