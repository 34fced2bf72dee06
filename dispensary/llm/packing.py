"""Packing documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.running import running_total

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker remembers, some 20 MB. Frequent words come early, so the first ones stay.
REMEMBERED = 100_000
#: The longest word that is remembered.
LONGEST = 32
#: The id that ends each document.
END = b"\0\0\0\0"


class Unsplittable(Exception):
    """The text has a space next to other white space, which the vocabulary may join."""


class Ids(dict):
    """Token ids of words, as little-endian 32-bit integers, encoded on first use."""

    def __init__(self, encode, prefix: str = ""):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, word: str) -> bytes:
        if self.prefix and (not word or word[0].isspace()):
            raise Unsplittable
        ids = np.array(self.encode(self.prefix + word), dtype="<u4").tobytes()
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a byte-level vocabulary, remembering words.

    The vocabulary never merges across a single space between two words, so a text's ids are
    those of its first word and then of each later word with its space.  Other texts are
    encoded whole, as are those that hold one of the vocabulary's special tokens.
    """

    def __init__(self, vocabulary: str):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as described:
            special = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = list(special)
        self.encode = lambda text: encoding.encode(text, allowed_special="all", disallowed_special=())
        self.first, self.later = Ids(encoding.encode_ordinary), Ids(encoding.encode_ordinary, " ")

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.encode(text), dtype="<u4").tobytes()
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except Unsplittable:
            return np.array(self.encode(text), dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def pieces_of(ids: bytes, capacity: int) -> list[tuple[int, int, int, int]]:
    """Cut a document's ids into (piece, start, length, checksum).

    A document that fits stays whole.  A longer one is cut into full pieces, of which the first
    takes the rest that fills no sequence.
    """
    n = len(ids) // 4
    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
    return [(k, a, b - a, crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def token_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, vocabulary: str) -> DataFrame:
    """The pieces of every document: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    out = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"

    @F.pandas_udf(out)
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(vocabulary)
        names = ("piece", "start", "length", "ids_crc32")
        for batch in texts:
            yield pd.Series(
                [
                    [dict(zip(names, p)) for p in pieces_of(encode(x if isinstance(x, str) else "") + END, capacity)]
                    for x in batch
                ]
            )

    return docs.select(F.col(id_col), F.explode(cut(text_col)).alias("__piece")).select(id_col, "__piece.*")


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length into sequences by best fit, longest first.

    Pieces of one length are interchangeable, and so are sequences with the same room left, so
    a step matches whole classes: the pieces still to place and the gaps are kept sorted by
    size, the pieces' successor among the gaps is looked up, ranks pair the two classes off
    one to one, the gaps shrink, and the next step begins.  The work depends on the capacity,
    not on the number of documents.

    Returns runs: pieces of ``length`` with ranks from ``rank`` on go to the sequences from
    ``sequence`` on, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # room left: runs (first sequence, number)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = next((g for g in range(length, capacity) if gaps.get(g)), None)
            if room is None:
                room, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            else:
                first, number = gaps[room].pop()
            taken = min(left, number)
            runs.append((length, rank, first, capacity - room))
            if taken < number:
                gaps.setdefault(room, []).append((first + taken, number - taken))
            if room > length:
                gaps.setdefault(room - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"])


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    vocabulary: str | None = None,
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``capacity`` tokens.

    A document is its ids and one closing id 0.  Only documents longer than a sequence are cut.
    ``vocabulary`` is the path of a byte-level rank file on the workers (default:
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names); the .json file of that name beside
    it lists the special tokens.

    Returns one row a piece: ``id_col``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there; no gaps).
    A null or empty text is one closing id.  Repeated rows are packed separately.  An empty table
    gives no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(docs, id_col, text_col, capacity, vocabulary).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row a length
    runs = best_fit(counts, capacity)
    rows = sum(counts.values())
    span = rows + 1
    starts = (runs["length"] * span + runs["rank"]).to_numpy(dtype=np.int64)
    order = np.argsort(starts)
    starts, runs = starts[order], runs.iloc[order].reset_index(drop=True)

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, lengths.to_numpy() * span + ranks.to_numpy(), side="right") - 1
        own = runs.iloc[run]
        return pd.DataFrame(
            {
                "sequence_id": own["sequence"].to_numpy() + ranks.to_numpy() - own["rank"].to_numpy(),
                "offset": own["offset"].to_numpy(),
            }
        )

    ranked = running_total(pieces, "length", F.lit(1), F.xxhash64(id_col, "piece", "ids_crc32"), "__rank", rows)
    return ranked.withColumn("__place", place("length", "__rank")).select(
        id_col, "piece", "start", "length", "ids_crc32", "__place.*"
    )
