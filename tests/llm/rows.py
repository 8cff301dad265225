"""Small documents made up for these tests: plain ones, and odd rows in a table with clashing column names."""

from __future__ import annotations

import random

SYLLABLES = "an the re in ti on er ea st le é ü ñ".split()
ODD_TEXTS = [
    None, "", " ", "\n \t", "a", "A", "a", "x " * 30_000, "x" * 9000, "Ünï cödé   text  with   gaps\r\n\x0b", "\U0001f600 and 'll we've",
    "same text twice over and over again today", "Same Text twice over and over again today", "tail \n", "<|endoftext|> x <|endoftext|>",
]
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size int, row string, share string, kept string, "
    "text_sha256 string, id string, n string, content string, score string, fingerprint string, slot string"
)


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def odd_documents(spark, extra: list[tuple] = ()):
    """Odd texts, a repeated row, a repeated id with another text, a missing id, and columns that operators also name."""
    rows = [(i, t, None, [None, "b", "a"][i % 3]) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[11], (3, "another text under a used id", None, "a"), (None, "no id", None, None), *extra]
    return spark.createDataFrame([(*r[:4], len(r[1] or ""), *["9"] * 0, 9, *["clash"] * 10) for r in rows], SCHEMA)
