"""What the text operators agree on: words, white space and ASCII lower case."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"

#: For ``bytes.translate``: lowers A-Z and leaves every other byte of UTF-8 text.
#: ``bytes.split()`` then yields exactly the words defined above.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ascii_lower(text: Column) -> Column:
    """Lower A-Z only; letters beyond ASCII keep their case.

    Pure ASCII text takes Spark's fast lower-casing, other text is translated.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for a missing text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def keeping_columns(docs: DataFrame, made: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A step's rows with the columns of ``docs`` as they were, also those named like one that the step makes."""
    aside = {c: f"__own_{c}" for c in made if c in docs.columns}
    return step(docs.withColumnsRenamed(aside)).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's lower-cased words, computed on its bytes at once."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(LOWER), dtype=np.uint8)
    inside = np.concatenate(([False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    # A word's hash is a sum over its bytes, each mixed with its place in the word.
    begins = np.zeros(len(raw), dtype=np.int64)
    begins[starts] = np.diff(starts, prepend=0)
    place = (np.arange(len(raw)) - np.cumsum(begins)).astype(np.uint64)
    code = mixed((raw.astype(np.uint64) + np.uint64(1)) * ODD + place * np.uint64(0xD6E8FEB86659FD93))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code, dtype=np.uint64)))
    return mixed(total[ends] - total[starts])
