"""Byte-pair encoding and decoding of texts of any length in constant memory.

The encoder reads a text block by block and emits a token as soon as no later character
can change it. How far later characters reach back follows from the merge list: text that
is appended can only stop or cause merges one after the other, each further left and each
later in the list than the one before. The longest such chain is the lookahead. The
decoder turns tokens back into text piece by piece, holding back at most the bytes of one
unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_WORD = "</w>"
BLOCK_CHARS = 1 << 16
OPEN_WORD_CHARS = 1 << 13
CACHED_WORDS = 200_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    """Bytes of a vocabulary entry; a blank marks the end of a word."""
    word = token.removesuffix(END_OF_WORD)
    return bytes(alphabet[c] for c in word) + b" " * (word != token)


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many bytes before its end a text's tokens can still change when text follows.

    ``merges`` are in order of priority. ``reach[t]`` is how far a change has come when a
    token that starts with t stands right of it.
    """
    reach: dict[bytes, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        now = before + len(left)
        reach[left] = max(reach.get(left, 0), now)
        longest = max(longest, now)
    return longest


class WordBpe(dict):
    """Vocabulary and merges of a tokenizer file whose words end in ``</w>``; caches words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, alphabet = spec["model"], byte_alphabet()
        self.surface = {i: token for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.surface |= {i: token for token, i in self.special.items()}
        ranks = {token_bytes(token, alphabet): i for token, i in model["vocab"].items()}
        self.merger = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.length = {i: len(token) for token, i in ranks.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.lookahead = sufficient_lookahead((token_bytes(a, alphabet), token_bytes(b, alphabet)) for a, b in pairs)
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = tuple(self.merger.encode_ordinary(word + " "))
        if len(word) < 64:
            self[word] = ids
        return ids

    def normalise(self, text: str) -> str:
        """Composed and lower-cased, each character by itself (a final sigma stays a sigma)."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def stable_prefix(self, part: str) -> tuple[list[int], int]:
        """Tokens of an unfinished word that stay as they are, and the characters they cover."""
        data = part.encode()
        # The unfinished word's own last bytes may be cut inside a character: stop before one.
        limit, at, done, kept, sure = len(data) - self.lookahead - 4, 0, [], 0, 0
        for token in self.merger.encode_ordinary(part):
            at += self.length[token]
            if at > limit:
                break
            done.append(token)
            if at == len(data) or data[at] & 0xC0 != 0x80:
                kept, sure = len(done), at
        return done[:kept], len(data[:sure].decode())


def _blocks(text: str, size: int) -> Iterator[str]:
    """Cut ``text`` where composing characters on either side gives the same as on the whole."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        while end < len(text) and not text[end].isascii():
            left, c = text[max(start, end - 32) : end], text[end]
            parts = unicodedata.normalize("NFC", left) + unicodedata.normalize("NFC", c)
            if not unicodedata.combining(c) and unicodedata.normalize("NFC", left + c) == parts:
                break
            end += 1
        yield text[start:end]
        start = end


def encode_stream(bpe: WordBpe, text: str, block_chars: int = BLOCK_CHARS) -> Iterator[list[int]]:
    """Token ids of ``text``, in lists that follow each other, each emitted once it is final."""
    for part in bpe.specials.split(text) if "<|" in text else (text,):
        if part in bpe.special:
            yield [bpe.special[part]]
            continue
        rest, read = "", 0
        for block in _blocks(part, block_chars):
            rest, read = rest + bpe.normalise(block), read + len(block)
            if read == len(part):
                break
            found = list(bpe.words.finditer(rest))
            if len(found) < 3 and len(rest) <= OPEN_WORD_CHARS:
                continue
            # The last two words can still grow or be split differently, unless the last
            # is so long that its beginning is final.
            last = found[-1] if found and len(found[-1].group()) > OPEN_WORD_CHARS else None
            final = found[:-1] if last else found[:-2]
            yield list(chain.from_iterable(bpe[word.group()] for word in final))
            if last:
                ids, covered = bpe.stable_prefix(last.group())
                yield ids
                rest = rest[last.start() + covered :]
            elif len(found) > 1:
                rest = rest[found[-2].start() :]
        yield list(chain.from_iterable(map(bpe.__getitem__, bpe.words.findall(rest))))


class Decoder:
    """Turns token ids into text piece by piece.

    ``pieces`` are the tokens' bytes, put together with ``separator`` between them. Bytes
    of a character whose end has not arrived yet are held back.
    """

    def __init__(self, pieces: dict[int, bytes], separator: bytes = b""):
        self.pieces, self.separator, self.begun = pieces, separator, False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        if not ids:
            return ""
        data = self.separator.join(map(self.pieces.__getitem__, ids))
        data = self.separator + data if self.begun else data
        self.begun = True
        return self.characters.decode(data)

    def finish(self) -> str:
        return self.characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids (array of int) of each row of ``docs``; NULL and empty texts have no ids."""

    @F.pandas_udf("array<int>")
    def ids_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = load_word_bpe(tokenizer_path)
        for texts in batches:
            yield pd.Series([list(chain.from_iterable(encode_stream(bpe, text or ""))) for text in texts], dtype=object)

    return docs.select("doc_id", ids_of("text").alias("ids"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and text of each row of ``encoded`` (doc_id, ids), tokens separated by blanks.

    Tokens appear as the vocabulary spells them, word ends included, since the tokenizer
    files with word ends define no other way back. NULL ids give an empty text.
    """

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = {i: token.encode() for i, token in load_word_bpe(tokenizer_path).surface.items()}
        for rows in batches:
            texts = []
            for ids in rows:
                decoder = Decoder(pieces, b" ")
                texts.append(decoder.feed([] if ids is None else list(ids)) + decoder.finish())
            yield pd.Series(texts, dtype=object)

    return encoded.select("doc_id", text_of("ids").alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text and return digests of both results, in constant memory.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks) and
    decoded_sha256 (of the decoded text in UTF-8). NULL counts as the empty text; other
    columns are ignored; repeated rows are answered each.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = load_word_bpe(tokenizer_path)
        pieces = {i: token.encode() for i, token in bpe.surface.items()}
        decimals = {i: str(i) for i in pieces}
        for texts in batches:
            rows = []
            for text in texts:
                count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                decoder = Decoder(pieces, b" ")
                for ids in encode_stream(bpe, text or ""):
                    if ids:
                        ids_hash.update(((" " if count else "") + " ".join(map(decimals.__getitem__, ids))).encode())
                        text_hash.update(decoder.feed(ids).encode())
                        count += len(ids)
                text_hash.update(decoder.finish().encode())
                rows.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def round_trip_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts of the documents table.

    The tokenizer file lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return round_trip_digests(read_table(spark, data_dir, "documents"), path)
