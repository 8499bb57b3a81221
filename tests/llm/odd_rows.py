"""Made-up documents with awkward rows, for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, digest string, row string, doc bigint, fingerprint string"
WORDS = "the river of stone and light that runs by an old mill when rain falls on green hills".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    passage = prose(99, 60)
    return [
        (1, prose(1, 80)),
        (2, prose(1, 80)),
        (3, prose(1, 80).replace("river", "RIVER")),
        (4, prose(2, 50) + " " + passage + " é " + prose(3, 40)),
        (5, prose(4, 30) + " " + passage),
        (6, None),
        (7, ""),
        (8, " \t\n"),
        (9, "one"),
        (10, prose(5, 30_000)),
        (11, "a" * 1000),
        (12, prose(6, 20)),
        (12, prose(6, 20)),
        (None, "no identifier"),
    ]


def documents(spark, rows=None):
    """The rows with further columns whose names the operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "x", None, 5, "y") for i, t in rows], SCHEMA)
