"""Groups of near copies by SimHash: exact comparison of 64-bit fingerprints in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.components import components, local_components
from dispensary.llm.text import words_of

BITS = 64
#: Fingerprints compared with each other at a time.
TILE = 1024
#: Fingerprints of one block that go to one task; larger blocks are dealt out as pairs of tiles.
BLOCK_ROWS = 16_384
#: Rows that one task compares at a time.
TASK_ROWS = 200_000


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer.

    A bit is set if over half of the shingles' XXH64 hashes (seed 42) have it set.  A text
    shorter than a shingle counts as one shingle; one without words has fingerprint 0.
    """
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in spans], dtype=np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """:func:`simhash` as a column."""

    @F.pandas_udf("bigint")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda x: simhash(x if isinstance(x, str) else None, shingle)).astype("int64")

    return hashed(text)


def _blocks(code: Column, radius: int) -> Column:
    """Block keys: fingerprints within ``radius`` bits share at least one.

    Cut into ``radius + 2`` fields, two such fingerprints agree in two fields or more, so a
    key is a pair of fields with their values.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    fields = [
        F.shiftrightunsigned(code, int(a)).bitwiseAND(F.lit((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(k), x, y) for k, (x, y) in enumerate(combinations(fields, 2))))


def _close_pairs(codes: np.ndarray, ones: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of codes within ``radius`` bits of each other; ``codes`` are sorted by ``ones``."""
    for i in range(0, len(codes), TILE):
        for j in range(i, len(codes), TILE):
            if ones[j] - ones[min(i + TILE, len(codes)) - 1] > radius:
                break  # further tiles have still more bits set
            apart = np.bitwise_count(codes[i : i + TILE, None] ^ codes[None, j : j + TILE])
            a, b = np.nonzero(apart <= radius)
            yield (a + i)[a + i < b + j], (b + j)[a + i < b + j]


def _linked(batch: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links found in the blocks of one task: every linked code with the first of its group."""
    codes, at = np.unique(batch["code"].to_numpy().view(np.uint64), return_inverse=True)
    ones = np.bitwise_count(codes).astype(np.int64)
    block = pd.factorize(batch["block"])[0]
    order = np.lexsort((ones[at], block))
    at, block = at[order], block[order]
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=len(block)))
    small = np.diff(cuts) <= 32
    # Small blocks are compared all at once: each row with the row d places further on.
    rows = np.flatnonzero(np.repeat(small, np.diff(cuts)))
    step = 1
    while len(rows):
        rows = rows[rows + step < len(block)]
        rows = rows[block[rows] == block[rows + step]]
        x, y = at[rows], at[rows + step]
        near = np.bitwise_count(codes[x] ^ codes[y]) <= radius
        a.append(x[near])
        b.append(y[near])
        step += 1
    for lo, hi in zip(cuts[:-1][~small], cuts[1:][~small]):
        own = at[lo:hi]
        for x, y in _close_pairs(codes[own], ones[own], radius):
            a.append(own[x])
            b.append(own[y])
    root = local_components(len(codes), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[root[linked]].view(np.int64)})


def _candidates(codes: DataFrame, radius: int) -> DataFrame:
    """Rows (block, code) to compare: blocks with one code are left out, large ones are cut into pairs of tiles.

    A large block's codes are tiled by the number of bits set (and a hash, if still too many).
    A code goes to the tile pairs whose bit numbers differ by the radius at most.
    """
    blocks = codes.select("code", F.explode(_blocks(F.col("code"), radius)).alias("block"))
    # Joined by a struct, the sizes are exchanged once more, and Spark can split a large block.
    sizes = blocks.groupBy("block").agg(F.count("*").alias("rows")).where("rows > 1").select(F.struct("block").alias("of"), "rows")
    split = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    ones = F.bit_count("code")
    own = ones * split + F.pmod(F.xxhash64("code"), split)
    others = F.sequence(F.greatest(F.lit(0), ones - radius) * split, (ones + radius + 1) * split - 1)
    pairs = F.transform(others, lambda other: F.xxhash64("block", F.least(own, other), F.greatest(own, other)))
    whole = F.array("block")
    return blocks.join(sizes, F.struct("block") == F.col("of")).select("code", F.explode(F.when(split == 1, whole).otherwise(pairs)).alias("block"))


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Each document with its fingerprint and the smallest id among its near copies.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked, and groups are
    what can be reached over links.  Equal fingerprints are compared once, however many
    documents share them.

    Returns ``id_col``, ``fingerprint`` (bigint) and ``component`` (the smallest id that can be
    reached, the document's own included).  Texts that are null or blank have fingerprint 0
    and are linked like any other.  Repeated rows give repeated results.  A document without an
    id takes part; a group without any id has a null ``component``.
    An empty table gives no rows.
    """
    coded = docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    codes = coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min(id_col).alias("first")).checkpoint()
    found = _candidates(codes, radius)
    tasks = max(1, codes.count() * 6 // TASK_ROWS)
    spread = found.withColumn("task", F.pmod(F.xxhash64("block"), F.lit(tasks)))
    edges = spread.groupBy("task").applyInPandas(lambda batch: _linked(batch, radius), "a bigint, b bigint")
    roots = components(edges)
    member = codes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first").alias("component"))
    named = member.join(smallest, "root").select("code", "component")
    return coded.join(named, F.col("fingerprint") == F.col("code")).select(id_col, "fingerprint", "component")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Of repeated rows with that id one stays.  Documents without an id stay.
    """
    groups = near_copy_groups(docs, id_col, text_col, shingle, radius)
    first = groups.where(F.col("component") == F.col(id_col)).select(id_col).distinct()
    known = docs.where(F.col(id_col).isNotNull()).join(first, id_col, "left_semi").dropDuplicates([id_col])
    return known.unionByName(docs.where(F.col(id_col).isNull()))
