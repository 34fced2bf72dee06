"""Text statistics against plain Python, and what the learned rules do with held-out labels."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from dispensary.llm.quality_rules import Condition, judge, learn_rules, verdict, with_statistics

from tests.llm.texts import frame, words


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = {}
    for x in windows:
        seen[x] = seen.get(x, 0) + 1
    inside = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics_match_plain_counts(spark):
    rng = random.Random(8)
    texts = [words(rng, rng.randint(0, 80), vocabulary=rng.choice([2, 5, 400])) for _ in range(150)]
    texts += [None, "", " \n\t\n", "a\nb\na\n\na ", "# <é> $5 \x0b|", "a b c d e", "a b c d e f a b c d e", "x " * 30_000, "a b  c"]
    texts += [" ".join(texts[:40]) * 3]
    got = {r.doc_id: tuple(r)[1:6] for r in with_statistics(frame(spark, enumerate(texts))).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_hold_on_other_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    taught, tested = (labels.where(f"doc_id % 2 = {k}") for k in (0, 1))
    rows = judge(docs, taught).where("NOT base_failed").join(tested, "doc_id").select("kept", "quality").collect()
    assert np.mean([r.kept for r in rows if r.quality]) >= 0.98
    assert np.mean([r.kept for r in rows if not r.quality]) <= 0.2


def test_rare_fault_gets_its_own_threshold(spark):
    """Invented counts: 3% of the poor texts have many exclamation marks, and one of them extremely many."""
    columns = "n_words n_symbols n_exclamations word_chars n_capitals n_dup_lines n_repeat_words n_bare poor".split()
    row = lambda i, symbols, marks, poor: (100, symbols, marks, 500 + i % 97, i % 7, 0, 0, 0, poor)
    rows = [row(i, 1, i % 3, False) for i in range(3000)] + [row(i, 30, i % 3, True) for i in range(1000)]
    rows += [row(i, 1, 10 + i % 5 if i else 100_000, True) for i in range(30)]
    counted = spark.createDataFrame(rows, columns)
    kept = counted.where(verdict(learn_rules(counted)))
    assert kept.where("poor").count() == 0 and kept.count() == 3000


def test_rules_are_readable_expressions(spark):
    rule = (Condition("symbols", True, 0.5), Condition("word length", False, 4.0))
    assert [str(c) for c in rule] == ["symbols > 0.5", "word length <= 4"]
    counted = with_statistics(frame(spark, [(1, "a# b# c#"), (2, "words without signs"), (3, "extraordinarily# long#")]))
    assert [r.kept for r in counted.withColumn("kept", verdict([rule])).orderBy("doc_id").collect()] == [False, True, True]


def test_odd_tables(spark):
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id bigint, quality int")
    docs = frame(spark, [(1, "one two " * 20), (1, "one two " * 20), (None, "x"), (4, None)]).selectExpr("*", "1 as kept", "2 as poor")
    got = judge(docs, labels).collect()
    assert len(got) == 4 and not any(r.kept for r in got)  # all repeat themselves or are too short
    assert judge(docs.limit(0), labels).count() == 0
    assert learn_rules(with_statistics(docs.limit(0)).selectExpr("*", "true as poor")) == []
