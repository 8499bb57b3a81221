"""Packing of tokenised documents into training sequences of power-of-two lengths.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each binary digit of what is left. Each piece is a
sequence of its own, so no sequence crosses documents and none needs padding. Batches are
drawn from pieces of one length.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.bpe import byte_alphabet, token_bytes
from invoicemart.llm.storage import read_table

SEQUENCE_TOKENS = 2048
DOCUMENT_END = 1
BYTE_TOKENIZER = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The split looks ahead from every blank of a run, which takes memory for each of them.
LONG_BLANKS = regex.compile(r"\p{White_Space}{10000,}")
UNSPLIT = r"[\s\S]+"
DOCS_AT_ONCE = 500


@lru_cache(maxsize=4)
def load_byte_bpe(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """Encoder for a byte-level tokenizer file; the file's special tokens keep their ids."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = byte_alphabet()
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ranks = {token_bytes(t, alphabet): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> np.ndarray:
    """Token ids of a text of any kind and length.

    Long runs of blanks are taken out before the text is split. As in the split, the last
    blank of a run goes with the word behind it.
    """
    encoder, parts, start = load_byte_bpe(path), [], 0
    for run in LONG_BLANKS.finditer(text):
        followed = run.end() < len(text) and not text.startswith(tuple(encoder.special_tokens_set), run.end())
        end = run.end() - 1 if followed else run.end()
        parts.append(encoder.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        parts.append(load_byte_bpe(path, UNSPLIT).encode_to_numpy(text[run.start() : end], disallowed_special=()))
        start = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[start:], allowed_special="all")])


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, longest first; ``longest`` is one too."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in range(longest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document of ``docs``, each a sequence of its own.

    A document's tokens are those of its text (NULL: none) followed by the end mark, id 1.
    Returns doc_id, start (tokens of the document before the piece), length, ids (little-
    endian unsigned 32-bit integers as binary), doc_tokens, sequence_id (unique in the
    result) and offset in the sequence, always 0. Other columns are ignored; repeated rows
    are packed each; an empty table gives no pieces.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_ONCE):
                rows = []
                part = batch.iloc[first : first + DOCS_AT_ONCE]
                for row, text in enumerate(part["text"]):
                    ids = np.append(encode(tokenizer_path, text or ""), DOCUMENT_END)
                    data, start = ids.astype("<u4").tobytes(), 0
                    for length in piece_lengths(len(ids), longest):
                        rows.append((row, start, length, data[4 * start : 4 * (start + length)], len(ids)))
                        start += length
                pieces = pd.DataFrame(rows, columns=["row", "start", "length", "ids", "doc_tokens"])
                pieces.insert(0, "doc_id", part["doc_id"].astype("Int64").array[pieces.pop("row").to_numpy(int)])
                yield pieces

    schema = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("bigint")
    )


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Store the sequences in one folder per length, from which batches of one length are read."""
    pieces.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token of the documents table lies after packing, with a checksum per piece.

    The tokenizer file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)
    return pack(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
