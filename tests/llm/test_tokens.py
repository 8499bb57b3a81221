"""Byte-pair encoding, decoding and packing against the tokenizers library."""

import os
import random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from invoicemart.llm import bpe, packing
from tests.llm.odd_rows import documents, texts

# Characters that tokenizers treat in special ways.
ODD = list("aab'sSrRe'tll  \n\té́İΣσς̈가각1２½!!''_-—\u0085​漢字ไทยক্ষা🙂­\x00Ωﬁ") + ["<|endoftext|>", "<|endoftext", "'ve", "the"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def joined(parts):
    return [token for part in parts for token in part]


def test_encoding_equals_the_library(folder):
    path = os.path.join(folder, bpe.WORD_TOKENIZER)
    library, own = Tokenizer.from_file(path), bpe.load_word_bpe(path)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 30)))
        expected = library.encode(text, add_special_tokens=False).ids
        for block in (bpe.BLOCK_CHARS, 7):
            assert joined(bpe.encode_stream(own, text, block)) == expected, text


def test_long_words_are_emitted_before_they_end(folder, monkeypatch):
    path = os.path.join(folder, bpe.WORD_TOKENIZER)
    library, own = Tokenizer.from_file(path), bpe.load_word_bpe(path)
    monkeypatch.setattr(bpe, "OPEN_WORD_CHARS", 1000)
    rng = random.Random(2)
    for letters in (["a"], ["a", "b", "th", "e", "in"], ["an", "é", "'", "s"], ["!"]):
        text = "".join(rng.choices(letters, k=5000))
        parts = list(bpe.encode_stream(own, text, 500))
        assert joined(parts) == library.encode(text, add_special_tokens=False).ids
        assert max(map(len, parts)) < 3000


def test_decoding_equals_the_library(spark, folder):
    path = os.path.join(folder, bpe.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in texts() if i not in (None, 12)]
    decoded = bpe.decode(bpe.encode(documents(spark, rows), path), path)
    expected = {i: library.decode(library.encode(t or "", add_special_tokens=False).ids, skip_special_tokens=False) for i, t in rows}
    assert {r.doc_id: r.text for r in decoded.collect()} == expected
    digests = bpe.round_trip_digests(documents(spark, rows), path).collect()
    assert {r.doc_id: r.n_tokens for r in digests} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in rows}


def test_decoder_holds_back_unfinished_characters():
    decoder = bpe.Decoder({0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"})
    assert [decoder.feed([0]), decoder.feed([]), decoder.feed([1, 2]), decoder.feed([0]), decoder.finish()] == ["", "", "éx", "", "�"]


def test_lookahead_follows_chains_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    assert bpe.sufficient_lookahead([(b"c", b"d"), (b"b", b"c"), (b"a", b"b")]) == 3
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]) == 1


def test_pieces_cover_each_document_once(spark, folder):
    path = os.path.join(folder, packing.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    rows = [(i, t) for i, t in texts() if i not in (None, 12)]
    pieces = packing.pack(documents(spark, rows), path).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc_id, text in rows:
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [packing.DOCUMENT_END]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert all(p.length.bit_count() == 1 and p.length <= 2048 and p.doc_tokens == len(ids) for p in own)


def test_stored_sequences_lie_in_buckets_of_one_length(spark, folder):
    docs = documents(spark, [(i, "word " * i) for i in range(40)])
    stored = corpus_pipeline.pack_sequences(spark, docs, "")
    expected = packing.pack(docs, os.path.join(folder, packing.BYTE_TOKENIZER))
    assert stored.columns == expected.columns and stored.exceptAll(expected).count() == 0 == expected.exceptAll(stored).count()
    tokens = F.octet_length("ids") / 4
    files = stored.groupBy(F.input_file_name()).agg(F.min(tokens).alias("least"), F.max(tokens).alias("most")).collect()
    assert len({f.least for f in files}) > 3 and all(f.least == f.most for f in files)


def test_byte_encoder_equals_the_library(folder):
    path = os.path.join(folder, packing.BYTE_TOKENIZER)
    library, own = Tokenizer.from_file(path), packing.load_byte_bpe(path)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(ODD, k=rng.randint(0, 30)))
        assert own.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids, text


def test_long_runs_equal_the_library(folder, monkeypatch):
    path = os.path.join(folder, packing.BYTE_TOKENIZER)
    library = Tokenizer.from_file(path)
    long = 2_000_000
    for text in (" " * long, "a" + " " * long + "a", "a" * long, "!" * long, "\u3000" * 400_000 + "\n b"):
        assert packing.encode(path, text).tolist() == library.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "LONG_BLANKS", regex.compile(r"\p{White_Space}{2,}"))
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices([*ODD, "  ", "\n\n", " \x1c", "\xa0 "], k=rng.randint(0, 12)))
        assert packing.encode(path, text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_repeated_rows_missing_ids_and_no_rows(spark, folder):
    path = os.path.join(folder, packing.BYTE_TOKENIZER)
    assert packing.pack(documents(spark, []), path).count() == 0
    assert {p.doc_id for p in packing.pack(documents(spark, [(None, "a"), (1, "b"), (1, "b")]), path).collect()} == {None, 1}


def test_corpus_pipeline_keeps_clean_documents_and_drops_copies(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, folder)
    given = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    copied = {text for text in given.values() if list(given.values()).count(text) > 1}
    assert kept <= set(given) and len(kept) > len(set(given.values())) / 2
    assert all(sum(given[i] == text for i in kept) <= 1 for text in copied)
    lengths = pieces.groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max("doc_tokens").alias("all")).collect()
    assert all(r.tokens == r.all for r in lengths)
