"""Scoring texts with an interpolated, modified Kneser-Ney bigram model of the corpus itself.

The corpus is cut into shards by a hash of each pair of neighbouring words.  A batch of documents
sends each of its different pairs once, with a count, so that neither counts nor look-ups of a
frequent word or pair meet in one task:

1. Each batch of documents sends every shard its different word pairs, packed as arrays.
2. Each shard adds up its pairs' counts, and sends what it knows of each word to that word's shard.
3. Word shards add up the words' figures and return them to the shards that asked.
4. Each shard holds its counts in sorted hash arrays, memory-mapped from an unnamed file,
   looks up the pairs of every batch, and returns their probabilities.
5. Each batch adds up the probabilities of its documents' pairs.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import ODD, mixed, word_hashes

#: Word pairs that one shard holds, on average, and that a batch of documents gathers.
SHARD_TOKENS = 4_000_000
#: Stands before the first word of a document and after its last.
EDGE = np.uint64(1)
#: Figures of a word: its count, the different words before it, the pairs it begins, and how
#: many different pairs it begins once, twice and more often.
FIGURES = 6
#: Sums over all words: tokens, different words, different pairs, words found after 1, 2, 3 and 4
#: different words, and different pairs found 1, 2, 3 and 4 times.
TOTALS = 11


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes; equal bytes of the numbers lie together and compress well."""
    planes = []
    for a in arrays:
        if a.dtype.kind in "iu" and len(a) and a.dtype != np.uint64:
            a = a.astype(np.min_scalar_type(int(a.max())) if a.min() >= 0 else np.int64)
        planes.append((a.dtype.str, np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes()))
    return zstandard.compress(pickle.dumps(planes), 1)


def _unpack(data: bytes) -> list[np.ndarray]:
    found = []
    for kind, raw in pickle.loads(zstandard.decompress(data)):
        size = np.dtype(kind).itemsize
        found.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).reshape(-1).view(kind))
    return found


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array, memory-mapped from a file that has no name and goes when it is no longer used."""
    if not len(array):
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, dtype=array.dtype, mode="r", shape=array.shape)


def _different(words: np.ndarray, word: np.ndarray, shards: int) -> tuple[np.ndarray, ...]:
    """Different pairs of a batch, sorted by shard.

    Returns the places of their words, their shards, which of them are the first to end in their
    word, and each token's pair.
    """
    pairs, at = np.unique(np.roll(word, 1).astype(np.int64) * len(words) + word, return_inverse=True)
    before, after = np.divmod(pairs, len(words))
    shard = ((mixed(words[before] * ODD + words[after]) >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    before, after, first = before[order], after[order], np.zeros(len(order), dtype=bool)
    first[np.unique(after, return_index=True)[1]] = True
    return before, after, shard[order], first, place[at]


def _pairs(batches: Iterator[pd.DataFrame], shards: int) -> Iterator[pd.DataFrame]:
    """Different word pairs of each batch, packed for each shard, and its documents under a negative number."""

    def packed(docs: list[tuple[int, bool, np.ndarray]]) -> pd.DataFrame:
        words, word, often = np.unique(np.concatenate([x for *_, h in docs for x in (h, [EDGE])]), return_inverse=True, return_counts=True)
        order = np.argsort(-often, kind="stable")  # frequent words get small numbers, which compress well
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        words, word = words[order], rank[word]
        ids = np.array([i for i, *_ in docs], dtype=np.int64)
        lengths = np.array([len(h) + 1 for *_, h in docs])
        trains = np.repeat([t for _, t, _ in docs], lengths)
        rows = [(~batch_id, batch_id, _pack(ids.view(np.uint64), lengths, words, word))]
        before, after, shard, first, at = _different(words, word, shards)
        counts = np.bincount(at[trains], minlength=len(shard))
        cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=shards))
        for a, b in zip(cuts, cuts[1:]):
            own, places = np.unique(np.concatenate((before[a:b], after[a:b])), return_inverse=True)
            steps = np.diff(places[: b - a], prepend=0)  # pairs are sorted by their first word
            rows.append((int(shard[a]), batch_id, _pack(words[own], steps, places[b - a :], counts[a:b], first[a:b].view(np.uint8))))
        return pd.DataFrame(rows, columns=["shard", "batch", "pairs"])

    waiting, tokens, batch_id = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text, train in zip(batch["id"], batch["text"], batch["train"]):
            hashes = word_hashes(text if isinstance(text, str) else "")
            waiting.append((MISSING if pd.isna(doc_id) else int(doc_id), bool(train), hashes))
            tokens += len(hashes) + 1
            if tokens >= SHARD_TOKENS:
                yield packed(waiting)
                waiting, tokens, batch_id = [], 0, batch_id + 1
    if waiting:
        yield packed(waiting)


#: Stands for a missing document id while documents are packed.
MISSING = -(2**63)


class Shard:
    """One shard's pairs: sorted words, each batch's pairs, and the sorted pairs of training documents with their counts."""

    def __init__(self, packed: pd.Series):
        parts = [_unpack(x) for x in packed]
        self.words = np.unique(np.concatenate([p[0] for p in parts]))
        self.pairs, self.first = [], [p[4].astype(bool) for p in parts]
        for words, steps, after, *_ in parts:
            place = np.searchsorted(self.words, words).astype(np.int64)
            self.pairs.append(place[np.cumsum(steps, dtype=np.int64)] * len(self.words) + place[after])
        counts = np.concatenate([p[3] for p in parts])
        self.known, at = np.unique(np.concatenate(self.pairs)[counts > 0], return_inverse=True)
        self.counts = np.bincount(at, counts[counts > 0], minlength=len(self.known)).astype(np.int64)

    def figures(self) -> np.ndarray:
        """What this shard adds to the figures of its words: one row a figure."""
        n = len(self.words)
        before, word = np.divmod(self.known, n)
        whole = lambda at, weights=None: np.bincount(at, weights, minlength=n).astype(np.int64)
        by_count = [whole(before[self.counts == k]) for k in (1, 2)] + [whole(before[self.counts > 2])]
        return np.stack([whole(word, self.counts), whole(word), whole(before, self.counts), *by_count])


def _ask(shard: int, packed: pd.Series, shards: int) -> pd.DataFrame:
    """The shard's figures, for the shards of its words."""
    if shard < 0:  # documents, which only their batch needs
        return pd.DataFrame(columns=["home", "shard", "figures"])
    own = Shard(packed)
    figures, home = own.figures(), (own.words % np.uint64(shards)).astype(np.int64)
    found = np.array([(own.counts == k).sum() for k in (1, 2, 3, 4)])
    rows = []
    for target in np.unique(home):
        at = home == target
        rows.append((int(target), shard, _pack(own.words[at], *figures[:, at], found)))
        found = found * 0  # told once
    return pd.DataFrame(rows, columns=["home", "shard", "figures"])


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Totals of the words of one home, for every shard that asked, and this home's part of the sums."""
    parts = [_unpack(x) for x in asked["figures"]]
    words, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    figures = np.stack(
        [np.bincount(at, np.concatenate([p[1 + k] for p in parts]), minlength=len(words)).astype(np.int64) for k in range(FIGURES)]
    )
    count, after = figures[0], figures[1]
    sums = [count.sum(), (count > 0).sum(), after.sum(), *((after == k).sum() for k in (1, 2, 3, 4)), *sum(p[-1].astype(np.int64) for p in parts)]
    rows, none = [], [0] * TOTALS
    for shard, part in zip(asked["shard"], parts):
        rows.append((shard, _pack(part[0], *figures[:, np.searchsorted(words, part[0])]), none if rows else [int(x) for x in sums]))
    return pd.DataFrame(rows, columns=["shard", "figures", "sums"])


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more."""
    if not n1 or not n2:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0, *np.clip(raw, 0.05, [1, 2, 3])])


def _score(packed: pd.DataFrame, answers: pd.Series, totals: np.ndarray) -> pd.DataFrame:
    """What the model knows of each batch's pairs in this shard."""
    own = Shard(packed["pairs"])
    tokens, words, pairs = totals[:3].astype(float)
    after = discounts(*totals[3:7])
    taken = discounts(*totals[7:11])
    parts = [_unpack(x) for x in answers]
    order = np.argsort(np.concatenate([p[0] for p in parts]))
    count, follows, begins, once, twice, often = (np.concatenate([p[1 + k] for p in parts])[order].astype(float) for k in range(FIGURES))
    # The lower order: in how many contexts a word occurs, and the rest spread over all words.
    spread = (after[1] * totals[3] + after[2] * totals[4] + after[3] * (words - totals[3] - totals[4])) / max(1.0, pairs)
    lower = np.maximum(follows - after[np.minimum(follows, 3).astype(int)], 0) / max(1.0, pairs) + (spread if pairs else 1) / (words + 1)
    left = np.divide(taken[1] * once + taken[2] * twice + taken[3] * often, begins, out=np.ones_like(begins), where=begins > 0)
    base = np.log10((count + 0.5) / (tokens + 0.5 * (words + 1)))
    # The model's arrays: sorted pairs with their discounted probabilities.
    known = _mapped(own.known)
    higher = _mapped((own.counts - taken[np.minimum(own.counts, 3)]) / begins[own.known // len(own.words)])
    rows = []
    for shard, batch_id, pair, first in zip(packed["shard"], packed["batch"], own.pairs, own.first):
        before, word = np.divmod(pair, len(own.words))
        chance = left[before] * lower[word]
        if len(known):
            place = np.minimum(np.searchsorted(known, pair), len(known) - 1)
            chance += np.where(known[place] == pair, higher[place], 0)
        ends = word[first]  # what concerns a word alone is told once a batch
        found = _pack((count > 0)[ends].astype(np.uint8), base[ends].astype(np.float32), np.log10(chance).astype(np.float32))
        rows.append((~batch_id, shard, int(tokens), found))
    return pd.DataFrame(rows, columns=["docs", "shard", "train_tokens", "found"])


def _told(packed: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """A shard's answers to all batches; nothing for documents."""
    if packed["shard"].iloc[0] < 0:
        return pd.DataFrame(columns=["docs", "shard", "train_tokens", "found"])
    return _score(packed, found["figures"], np.array(found["totals"].iloc[0]))


def _added(docs: pd.DataFrame, told: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The sums of one batch's documents over all their pairs; nothing for a shard's pairs."""
    if not len(told):
        return pd.DataFrame(columns=["id", "train_tokens", *SUMS])
    ids, lengths, words, word = _unpack(docs["pairs"].iloc[0])
    _, after, _, first, at = _different(words, word, shards)
    lengths = lengths.astype(np.int64)
    known, base, chance = map(np.concatenate, zip(*map(_unpack, told.sort_values("shard")["found"])))
    own = np.empty((2, len(words)))
    own[:, after[first]] = known, base
    sums = [np.add.reduceat(x.astype(float), np.cumsum(lengths) - lengths) for x in (own[0][word], own[1][word], chance[at])]
    found = pd.DataFrame({"id": ids.view(np.int64), "train_tokens": told["train_tokens"].iloc[0], **dict(zip(SUMS, [lengths, *sums]))})
    return found.astype({"n_known": "int64"})


SUMS = ["n_tokens", "n_known", "base_score", "score"]


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a model counted from those for which ``training`` is true.

    Tokens are the text's words with A-Z lowered and one end.  Returns, for each row,

    * ``n_tokens``, and ``n_known``, how many of them occur in training
    * ``train_tokens``, all tokens in training
    * ``base_score``, the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) for a token's count c among N
      training tokens, V of them different
    * ``score``, the log10 probability of the text under the model

    A null or blank text has only its end.  Each row trains the model and has its own result,
    also if its id is missing or occurs again.  Without training documents all tokens are equally improbable.
    An empty table gives no rows.
    """
    # As text, ids stay exact: pandas turns numbers next to a missing one into floats.
    rows = docs.select(F.col(id_col).cast("bigint").cast("string").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("train"))
    letters = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, letters // (6 * SHARD_TOKENS))
    pairs = rows.mapInPandas(lambda batches: _pairs(batches, shards), "shard bigint, batch bigint, pairs binary")
    asked = pairs.groupBy("shard").applyInPandas(
        lambda key, own: _ask(int(key[0]), own["pairs"], shards), "home bigint, shard bigint, figures binary"
    )
    answers = asked.groupBy("home").applyInPandas(_answer, "shard bigint, figures binary, sums array<bigint>")
    totals = answers.agg(F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(TOTALS))))
    # The sums join as a subquery of the same plan, so the word pairs are shuffled once for all steps.
    told = answers.select("shard", "figures").withColumn("totals", totals.scalar())
    scored = pairs.groupBy("shard").cogroup(told.groupBy("shard")).applyInPandas(
        _told, "docs bigint, shard bigint, train_tokens bigint, found binary"
    )
    added = pairs.groupBy("shard").cogroup(scored.groupBy("docs")).applyInPandas(
        lambda docs, found: _added(docs, found, shards),
        "id bigint, train_tokens bigint, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return added.select(
        F.when(F.col("id") != MISSING, F.col("id")).alias(id_col), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
