"""Fingerprints against exact generalised Jaccard similarity, and neighbours across partitions."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from dispensary.llm.likeness import compare_with_next, fingerprint, likeness, weighted_terms

from tests.llm.texts import frame, words


def exact(a, b):
    x, y = (dict(zip(*map(np.ndarray.tolist, weighted_terms(t)))) for t in (a, b))
    keys = x.keys() | y.keys()
    return sum(min(x.get(k, 0), y.get(k, 0)) for k in keys) / sum(max(x.get(k, 0), y.get(k, 0)) for k in keys)


def test_agreement_estimates_similarity():
    rng = random.Random(9)
    errors = []
    for pair in range(250):
        # Each pair has words of its own, or the pairs' errors would go together.
        fresh = lambda n: words(rng, n, vocabulary=60).replace("w", f"{pair}w")
        a = fresh(rng.randint(5, 150))
        b = a[: int(len(a) * rng.random())] + " " + fresh(rng.randint(1, 60))
        errors.append(likeness(fingerprint(a), fingerprint(b)) - exact(a, b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07
    assert likeness(fingerprint("A b\tC"), fingerprint("a B c")) == 1 == likeness(fingerprint(None), fingerprint(" "))


def test_agreement_estimates_similarity_of_long_texts():
    """Texts that share their frequent words, but none of their several hundred thousand shingles."""
    errors = []
    for seed in range(6):
        rng = np.random.default_rng(seed)
        a, b = (" ".join(f"{seed}w{k}" for k in rng.integers(3000, size=300_000)) for _ in range(2))
        errors.append(likeness(fingerprint(a), fingerprint(b)) - exact(a, b))
    assert abs(np.mean(errors)) < 0.05 and np.max(np.abs(errors)) < 0.15


def test_neighbours(spark):
    rng = random.Random(10)
    rows = [(7 * i, words(rng, rng.randint(0, 40))) for i in range(200)] + [(3, None), (2000, ""), (2001, "é"), (2002, "z" * 200_000)]
    got = {r.doc_id: r for r in compare_with_next(frame(spark, random.sample(rows, len(rows)))).collect()}
    texts = [(i, t or "") for i, t in sorted(rows)]
    assert len(got) == len(texts)
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        own, other = fingerprint(text), fingerprint(changed)
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == sha256(changed.encode()).hexdigest()
        assert bytes(got[i].fingerprint) == own.tobytes() and bytes(got[i].edited_fingerprint) == other.tobytes()
        assert got[i].near_edited == likeness(own, other) and got[i].near_next == likeness(own, fingerprint(following))


def test_odd_tables(spark):
    assert compare_with_next(frame(spark, [])).count() == 0
    assert compare_with_next(frame(spark, [(5, "only one here")])).first().near_next == 1
    docs = frame(spark, [(1, "a"), (1, "a"), (None, "b")]).selectExpr("*", "1 as part", "2 as id", "3 as edge")
    assert compare_with_next(docs).count() == 3
    large = [None, 2**60 + 1, 2**60 + 2]
    assert sorted(r.doc_id or 0 for r in compare_with_next(frame(spark, [(i, "a") for i in large])).collect()) == [0, *large[1:]]
