"""Kneser-Ney scores against a plain model with dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from dispensary.llm import ngram_model
from dispensary.llm.ngram_model import discounts, score_texts

from tests.llm.texts import frame, words


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "</s>"]


def plain_model(texts):
    """The probability of a word after another, by the textbook."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *tokens(t)], tokens(t)))
    follows, begins = Counter(w for _, w in pairs), Counter()
    for (v, _), c in pairs.items():
        begins[v] += c
    number = lambda counts, k: sum(c == k for c in counts.values())
    d, e = (discounts(*(number(x, k) for k in (1, 2, 3, 4))) for x in (pairs, follows))
    spread = sum(e[min(c, 3)] for c in follows.values()) / len(pairs)

    def chance(v, w):
        lower = max(follows[w] - e[min(follows[w], 3)], 0) / len(pairs) + spread / (len(follows) + 1)
        if not begins[v]:
            return lower
        left = sum(d[min(c, 3)] for (x, _), c in pairs.items() if x == v) / begins[v]
        return max(pairs[v, w] - d[min(pairs[v, w], 3)], 0) / begins[v] + left * lower

    return chance, follows


def test_scores_match_plain_model(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 150)  # several shards and batches
    rng = random.Random(11)
    rows = [(i, words(rng, rng.randint(0, 40), vocabulary=50).replace("w1", "W1")) for i in range(120)] + [(500, None), (501, " \n"), (502, "new words ÉTÉ")]
    train = [t for i, t in rows if i % 4]
    chance, follows = plain_model(train)
    known = "w0"
    assert sum(chance(known, w) for w in [*follows, "unseen"]) == pytest.approx(1)
    count = Counter(w for t in train for w in tokens(t))
    total = sum(count.values())
    got = {r.doc_id: r for r in score_texts(frame(spark, rows), F.col("doc_id") % 4 != 0).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        own, r = tokens(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert r.base_score == pytest.approx(sum(log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own))
        assert r.score == pytest.approx(sum(log10(chance(v, w)) for v, w in zip(["<s>", *own], own)))


def test_frequent_pair_is_sent_once_a_batch(spark):
    docs = frame(spark, [(i, "a b " * 50) for i in range(300)]).repartition(10).selectExpr("doc_id AS id", "text", "true AS train")
    sent = docs.mapInPandas(lambda x: ngram_model._pairs(x, 4), "shard bigint, batch bigint, pairs binary").where("shard >= 0").collect()
    batches = {r.batch for r in sent}
    counts = [ngram_model._unpack(r.pairs)[3] for r in sent]
    assert len(batches) == 10
    assert sum(map(len, counts)) == 4 * len(batches)  # edge a, a b, b a, b edge
    assert sum(int(c.sum()) for c in counts) == 300 * 101


def test_odd_tables(spark):
    assert score_texts(frame(spark, []), F.lit(True)).count() == 0
    alone = score_texts(frame(spark, [(1, "a b"), (2, "")]), F.lit(False)).collect()
    assert all(r.score == 0 and r.train_tokens == 0 for r in alone)
    rows = [(1, "a b a"), (1, "a b a"), (1, "b"), (None, "a"), (None, "a b"), (3, "b " * 100_000)]
    docs = frame(spark, rows).selectExpr("*", "1 as id", "2 as shard", "3 as pairs")
    got = Counter((r.doc_id, r.n_tokens) for r in score_texts(docs, F.lit(True)).collect())
    assert got == {(1, 4): 2, (1, 2): 1, (None, 2): 1, (None, 3): 1, (3, 100_001): 1}
    large = [None, 2**60 + 1, 2**60 + 2]
    assert {r.doc_id for r in score_texts(frame(spark, [(i, "a") for i in large]), F.lit(True)).collect()} == set(large)
