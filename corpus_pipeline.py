"""From raw documents to training sequences, one stored stage after the other.

Each stage takes (spark, docs, data_dir), works on every document the stage before it
kept, and returns a DataFrame that is stored before the next stage reads it. The last
stage stores its sequences itself, by length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from invoicemart.llm.exact_dedup import drop_exact_duplicates
from invoicemart.llm.packing import BYTE_TOKENIZER, pack, write_length_buckets
from invoicemart.llm.quality import drop_low_quality
from invoicemart.llm.repeated_text import drop_repeated_text
from invoicemart.llm.simhash import drop_near_duplicates
from invoicemart.llm.storage import read_table, shared_dir, stage


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts; it learns from the labels table."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return drop_near_duplicates(docs)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of all texts."""
    return drop_repeated_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts, cut them into sequences of power-of-two lengths and store those by length."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    path = shared_dir(spark, "packing")
    write_length_buckets(pieces, path)
    return spark.read.schema(pieces.schema).parquet(path).select(pieces.columns)


STAGES = [
    ("quality", select_quality),
    ("exact duplicates", remove_copies),
    ("near duplicates", remove_near_copies),
    ("repeated passages", remove_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    *earlier, (_, last) = STAGES
    for name, apply in earlier:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return last(spark, docs, data_dir)
