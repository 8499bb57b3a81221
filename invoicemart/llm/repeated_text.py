"""Removal of passages that occur more than once in a corpus.

Every string of 200 bytes (a window) that starts at two places is removed at both. Windows
meet in three steps:

1. Each window is tied to the smallest hash among its 32-byte strings, its anchor. Equal
   windows have equal anchors, so windows whose anchor is unique are done. Neighbouring
   windows with the same anchor form a segment.
2. Segments that are equal as a whole are repeated as a whole.
3. Different segments around equal anchors may still share windows. They are brought
   together by anchor, and their windows are sorted as four symbols of 50 bytes each, one
   symbol after the other from the last to the first (a radix sort). Neighbours in that
   order with four equal symbols are the repeated windows; a symbol stands for its 64-bit
   hash.

No suffix array or Burrows-Wheeler transform is built: merging transforms takes one pass
over every suffix for each byte of common prefix, 200 in all, while the sort takes four
passes over the few windows that the first two steps leave open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicemart.llm.storage import read_table, stage

WINDOW = 200
GRAM = 32
SYMBOL = 50
PIECE = 1 << 19  # longer texts are searched for anchors piece by piece
POSITION = np.uint64((1 << 20) - 1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEGMENTS_TOGETHER = 20_000  # of one anchor; more are dealt out by the windows' text
WINDOWS_TOGETHER = 250_000
SEGMENTS_AT_ONCE = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * FACTOR
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position on."""
    hashes, width = _mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < GRAM:
        hashes = _mix(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    return hashes


def _window_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, WINDOW - GRAM, GRAM), WINDOW - GRAM):
        hashes = _mix(hashes * np.uint64(5) + grams[starts + offset])
    return hashes


def anchored_segments(data: np.ndarray) -> np.ndarray:
    """Segments of a text as columns start, windows, anchor and content (hashes), all int64."""
    found = [np.zeros((4, 0), np.int64)]
    for first in range(0, max(0, len(data) - WINDOW + 1), PIECE):
        grams = gram_hashes(data[first : first + PIECE + WINDOW - 1])
        # The smallest hash of each window, and in its low bits where it stands.
        low, width, grams_in_window = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64), 1, WINDOW - GRAM + 1
        while 2 * width <= grams_in_window:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: width - grams_in_window], low[grams_in_window - width :])
        at = (low & POSITION).astype(np.int64)
        start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        end = np.append(start[1:], len(at))
        anchor = at[start]
        content = _mix(_window_hashes(grams, start) * np.uint64(7) + _window_hashes(grams, end - 1))
        content = _mix(content + ((end - start) << 10 | (anchor - start)).astype(np.uint64))
        found.append(np.stack([start + first, end - start, grams[anchor].view(np.int64), content.view(np.int64)]))
    return np.concatenate(found, axis=1)


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column("doc").to_numpy(), batch.column("text")
        for first in range(0, len(keys), 1000):
            found = [anchored_segments(_bytes(text.as_py())) for text in texts[first : first + 1000]]
            start, windows, anchor, content = np.concatenate(found, axis=1)
            doc = np.repeat(keys[first : first + 1000], [part.shape[1] for part in found])
            columns = [doc, start, windows, anchor, content]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc", "start", "windows", "anchor", "content"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    names = ["anchor", "content", "part", "parts", "windows"]
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data = (text.as_py() or "").encode()
            wanted = wanted.values
            starts, windows = wanted.field("start").to_numpy(), wanted.field("windows").to_numpy()
            parts = [data[start : start + count + WINDOW - 1] for start, count in zip(starts, windows)]
            yield pa.RecordBatch.from_arrays([*(wanted.field(name) for name in names), pa.array(parts, pa.binary())], [*names, "data"])


class Shard:
    """Windows of some segments, sorted by the hashes of their four symbols of 50 bytes.

    ``place`` is a window's segment * 1024 + its offset there.
    """

    def __init__(self, place: np.ndarray, symbols: np.ndarray):
        self.place, self.symbols = place, symbols

    @classmethod
    def of_segments(cls, first: int, data: list[bytes], windows: np.ndarray, part: np.ndarray, parts: np.ndarray) -> Shard:
        text = np.frombuffer(b"".join(data), np.uint8)
        begins = np.cumsum([0, *map(len, data[:-1])])
        segment = np.repeat(np.arange(len(data)), windows)
        offset = np.arange(len(segment)) - np.repeat(np.cumsum(windows) - windows, windows)
        grams = gram_hashes(text)
        blocks = _mix(grams[: GRAM - SYMBOL] * np.uint64(5) + grams[SYMBOL - GRAM :])
        at = begins[segment] + offset
        own = blocks[at] % parts[segment].astype(np.uint64) == part[segment].astype(np.uint64)
        at, place = at[own], (segment[own] + first) * 1024 + offset[own]
        return merge([cls(place, np.stack([blocks[at + i] for i in range(0, WINDOW, SYMBOL)]))])

    def between(self, begin: int, end: int) -> Shard:
        return Shard(self.place[begin:end], self.symbols[:, begin:end])


def merge(shards: list[Shard]) -> Shard:
    """One shard with the windows of all, sorted anew.

    Each round brings the windows in the order of one more symbol, from the last to the
    first, keeping that of the round before among equals.
    """
    place = np.concatenate([s.place for s in shards])
    symbols = np.concatenate([s.symbols for s in shards], axis=1)
    order = np.arange(len(place))
    for symbol in symbols[::-1]:
        order = order[np.argsort(symbol[order], kind="stable")]
    return Shard(place[order], symbols[:, order])


def repeated_windows(shards: list[Shard]) -> np.ndarray:
    """Places of the windows whose whole text occurs at another place of ``shards``.

    Equal windows are neighbours once the shards are merged. As these are sorted, they are
    merged one range of first symbols after the other, so that memory holds few windows twice.
    """
    ranges = sum(len(s.place) for s in shards) // WINDOWS_TOGETHER + 1
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)
    cuts = [[0, *np.searchsorted(s.symbols[0], limits), len(s.place)] for s in shards]
    found = []
    for i in range(ranges):
        merged = merge([s.between(cut[i], cut[i + 1]) for s, cut in zip(shards, cuts)])
        same = (merged.symbols[:, 1:] == merged.symbols[:, :-1]).all(axis=0)
        found.append(merged.place[(np.append(same, False) | np.append(False, same))[: len(merged.place)]])
    return np.concatenate(found)


def _runs(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, first and end of each run of neighbouring offsets."""
    place = np.sort(place)
    begins = np.concatenate([[True], np.diff(place) > 1])[: len(place)]
    ends = np.append(begins[1:], True)[: len(place)]
    return place[begins] // 1024, place[begins] % 1024, place[ends] % 1024 + 1


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows that arrive in order of anchor, and report repeated runs of them."""
    shards: list[Shard] = []
    keys: list[np.ndarray] = []
    before = None

    def add(columns: list[np.ndarray], data: list[bytes], piece: slice) -> None:
        begin, end, _ = piece.indices(len(data))
        for first in range(begin, end, SEGMENTS_AT_ONCE):
            some = slice(first, min(first + SEGMENTS_AT_ONCE, end))
            anchor, content, part, parts, windows = (column[some] for column in columns)
            known = sum(key.shape[1] for key in keys)
            shards.append(Shard.of_segments(known, data[some], windows, part, parts))
            keys.append(np.stack([anchor, content]))

    def report() -> pa.RecordBatch:
        anchor, content = np.concatenate(keys, axis=1)
        segment, first, end = _runs(repeated_windows(shards))
        shards.clear()
        keys.clear()
        columns = [anchor[segment], content[segment], first, end]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "content", "first", "end"])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(i).to_numpy() for i in range(5)]
        data = batch.column("data").to_pylist()
        group = np.stack([columns[0], columns[2]], axis=1)
        changes = np.flatnonzero((group != np.concatenate([group[:1] if before is None else before, group[:-1]])).any(axis=1))
        before, complete = group[-1:], changes[-1] if len(changes) else 0
        add(columns, data, slice(0, complete))
        # Everything up to the last change of anchor is complete and can be forgotten.
        if len(changes) and sum(len(s.place) for s in shards) > WINDOWS_TOGETHER:
            yield report()
        add(columns, data, slice(complete, None))
    if keys:
        yield report()


def _repeats(docs: DataFrame) -> DataFrame:
    """Per document key the runs of repeated windows, as first * 1024 + length."""
    shape = "doc bigint, start bigint, windows bigint, anchor bigint, content bigint"
    segments = stage(docs.select("doc", "text").mapInArrow(_segments, shape), "segments")
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("differ")
    )
    # Stored, so that the join can split an anchor that very many places share.
    known = stage(anchors.where("places > 1").drop("places"), "anchors")
    met = stage(segments.join(known, "anchor"), "met")

    around = met.where("differ").groupBy("anchor", "content")
    distinct = around.agg(F.count("*").alias("places"), F.min(F.struct("doc", "start", "windows")).alias("at"))
    parts = distinct.groupBy("anchor").agg(F.ceil(F.count("*") / SEGMENTS_TOGETHER).alias("parts"))
    wanted = (
        distinct.join(parts, "anchor")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .groupBy("at.doc")
        .agg(F.collect_list(F.struct("anchor", "content", "part", "parts", "at.start", "at.windows")).alias("wanted"))
    )
    cut = docs.join(wanted.hint("shuffle_hash"), "doc").mapInArrow(
        _cut_out, "anchor bigint, content bigint, part bigint, parts bigint, windows bigint, data binary"
    )
    shared = (
        cut.repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(_shared_windows, "anchor bigint, content bigint, first bigint, end bigint")
    )
    whole = distinct.where("places > 1").select(
        "anchor", "content", F.lit(0).cast("bigint").alias("first"), F.col("at.windows").alias("end")
    )
    partly = met.where("differ").join(shared.unionByName(whole), ["anchor", "content"])
    runs = partly.select("doc", (F.col("start") + F.col("first")).alias("first"), (F.col("end") - F.col("first")).alias("length"))
    copies = met.where("not differ").select("doc", F.col("start").alias("first"), F.col("windows").alias("length"))
    runs = runs.unionByName(copies)
    return runs.groupBy("doc").agg(F.collect_list(F.col("first") * 1024 + F.col("length")).alias("runs"))


def removed_spans(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the bytes that the windows of ``runs`` cover, joined where they touch."""
    runs = np.sort(runs)
    begin, end = runs // 1024, np.maximum.accumulate(runs // 1024 + runs % 1024 + WINDOW - 1)
    apart = np.flatnonzero(begin[1:] > end[:-1]) + 1
    return begin[np.concatenate([[0], apart])], end[np.append(apart - 1, len(end) - 1)]


def kept_bytes(text: str | None, runs: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """A text's size, removed bytes, removed spans and the bytes that stay."""
    data = (text or "").encode()
    if runs is None:
        return len(data), 0, 0, data
    begins, ends = removed_spans(np.asarray(runs))
    kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
    return len(data), len(data) - len(kept), len(begins), kept


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` without the passages that occur more than once.

    Every byte covered by a 200-byte string that also starts anywhere else in ``docs``, in
    the same document or another, is removed at each place. Returns all columns of ``docs``
    as one column, row (without text), and n_bytes, n_removed, n_spans (removed runs of
    bytes) and kept (the other bytes, as binary since a run may begin inside a character).
    NULL counts as the empty text; repeated rows repeat their whole text; an empty table
    gives an empty result.
    """

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = [kept_bytes(text, found) for text, found in zip(texts, runs)]
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text", F.struct(*others).alias("row"))
    joined = keyed.join(_repeats(keyed).hint("shuffle_hash"), "doc", "left")
    return joined.select("row", remove("text", "runs").alias("left")).select("row", "left.*")


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of text, and n_chars, if there, counted anew.

    A character that is only partly covered by a passage goes with it. All rows stay, also
    those whose text becomes empty.
    """

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return pd.Series([bytes(data).decode(errors="ignore") for data in kept], dtype=object)

    found = remove_repeated_text(docs).select("row", decoded("kept").alias("kept_text"))
    columns = {name: F.col("row").getField(name) for name in docs.columns if name != "text"}
    columns["text"] = F.col("kept_text")
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[name].alias(name) for name in docs.columns))


def repeated_text_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what is not."""
    found = remove_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
