"""The quality classifier against labels that it never sees."""

from __future__ import annotations

import os

import numpy as np

from dispensary.llm.quality_model import keep_good, posterior, score_quality

from tests.llm.texts import frame


def test_agrees_with_held_out_labels(spark, sf001):
    scored = score_quality(spark.read.parquet(os.path.join(sf001, "documents.parquet")))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    rows = scored.select("doc_id", "kept").join(labels, "doc_id").collect()
    good, poor = [r.kept for r in rows if r.quality], [r.kept for r in rows if not r.quality]
    assert np.mean(good) >= 0.99 and np.mean(poor) <= 0.05


def test_error_rates_are_told_from_agreement():
    rng = np.random.default_rng(0)
    poor = rng.random(50_000) < 0.2
    rates = np.array([[0.02, 0.8], [0.05, 0.7], [0.01, 0.6], [0.3, 0.35]])
    seen = (rng.random((50_000, 4)) < rates[:, poor.astype(int)].T).astype(int)
    patterns, at, counts = np.unique(seen, axis=0, return_inverse=True, return_counts=True)
    judged = posterior(patterns, counts.astype(float))[at.ravel()] > 0.5
    assert (judged == poor).mean() > 0.95


def test_odd_tables(spark):
    assert score_quality(frame(spark, [])).count() == 0
    plain = "The shop opens at nine, and closes at six. Ask for help at the desk."
    rows = [(i, f"{plain} Number {i}.") for i in range(60)] + [(i, "BUY!! NOW!! CHEAP!! PILLS!! " * 9) for i in range(60, 70)]
    rows += [(100, None), (101, ""), (102, plain * 20_000), (103, plain), (103, plain), (None, plain)]
    docs = frame(spark, rows).selectExpr("*", "'x' as quality", "1 as votes", "2 as hash", "3 as features")
    got = score_quality(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.quality <= 1 for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert set(range(60)) | {102, 103, None} <= kept and not kept & set(range(60, 70))
    assert keep_good(docs).columns == docs.columns
    assert {r.quality for r in keep_good(docs).collect()} == {"x"}


def test_verdict_does_not_depend_on_length(spark, sf001):
    """Good documents joined into ever longer ones stay good."""
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("quality = 1")
    texts = [r.text for r in docs.join(labels, "doc_id").where("lang = 'en'").orderBy("doc_id").select("text").collect()]
    joined = [(-1 - k, "\n".join(texts[k::parts])) for parts in (1, 3, 10) for k in range(parts)]
    long = frame(spark, [(i - 100 * len(t), t) for i, t in joined])
    scored = score_quality(docs.select("doc_id", "text").unionByName(long.select("doc_id", "text"))).where("doc_id < 0")
    assert all(r.kept for r in scored.collect())
