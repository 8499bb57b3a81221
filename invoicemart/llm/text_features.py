"""Hashed byte n-grams of whole texts, and bounded training samples of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of ``text``'s byte trigrams, hashed to FEATURES places."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(FEATURES, np.float32)
    trigrams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    places = (trigrams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    return np.sqrt(np.bincount(places, minlength=FEATURES) / len(places)).astype(np.float32)


@F.pandas_udf(BinaryType())
def packed_profile(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """An n-gram profile's non-zero places and values, for sending a sample to the driver."""
    for texts in batches:
        packed = []
        for text in texts:
            profile = ngram_profile(text or "")
            places = np.flatnonzero(profile)
            packed.append(places.astype("<u2").tobytes() + profile[places].astype("<f4").tobytes())
        yield pd.Series(packed, dtype=object)


def collect_profiles(sample: DataFrame, text: Column, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and labels of a ``sample`` whose size the caller has bounded, in doc_id order."""
    rows = sample.select("doc_id", F.col(label).alias("label"), packed_profile(text).alias("profile")).collect()
    rows.sort(key=lambda row: (row.doc_id is None, row.doc_id or 0, str(row.label), bytes(row.profile)))
    profiles = np.zeros((len(rows), FEATURES), np.float32)
    for at, row in enumerate(rows):
        data = bytes(row.profile)
        count = len(data) // 6
        profiles[at, np.frombuffer(data, "<u2", count)] = np.frombuffer(data, "<f4", count, 2 * count)
    return profiles, np.array([row.label for row in rows])


def minimise(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Follow ``gradient`` downhill from ``start`` with steps scaled by its running size (Adam)."""
    at, mean, square = start.astype(np.float64), np.zeros_like(start, np.float64), np.zeros_like(start, np.float64)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        at -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
