"""Source mixing: targets, what is taken, and the order of training."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dispensary.llm import running
from dispensary.llm.curriculum import capped_targets, demand, mixed, plan_mix

from tests.llm.texts import frame, words


def test_full_sources_pass_their_excess_on():
    shares = np.array([0.625, 0.25, 0.125])
    assert capped_targets(shares, np.array([100.0, 100, 100]), 300, 3).tolist() == [187.5, 75, 37.5]
    # The first may give 30 only; the rest is shared 2 to 1, and then the second is full too.
    assert capped_targets(shares, np.array([10.0, 50, 240]), 300, 3).tolist() == [30, 150, 120]
    assert capped_targets(shares, np.zeros(3), 0, 3).tolist() == [0, 0, 0]


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_BUCKET", 20)  # several buckets a source
    rng = random.Random(2)
    sizes = [("a", 60), ("b", 300), (None, 90), ("é", 10), ("Z", 40)]
    rows = [(i, words(rng, rng.randint(1, 40)), s) for i, s in enumerate(s for s, n in sizes for _ in range(n))]
    rows += [(9000, None, "a"), (9001, " \n", "b")]
    got = plan_mix(frame(spark, rows)).collect()
    again = {r.doc_id: r.taken for r in plan_mix(frame(spark, rows[::-1])).collect()}
    assert {r.doc_id: r.taken for r in got} == again
    count = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    order = ["Z", "a", "b", "é", None]
    per = np.array([sum(count[i] for i, _, s in rows if s == o) for o in order], dtype=float)
    want = capped_targets(np.array([5, 2, 1, 5, 2]) / 15, per, per.sum(), 3)
    for o, size, target in zip(order, per, want):
        own = [r for r in got if r.source == o]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == round(target)
    assert all(r.size == count[r.doc_id] and 0 <= r.taken <= 3 * r.size for r in got)
    assert all(r.taken == sum(c.words for c in r.copies) for r in got)


def test_schedules_move_sources_in_time(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 20), "early" if i % 2 else "late") for i in range(400)]
    ramps = lambda names: {"early": [(0, 1.0), (1, 0.0)], "late": [(0, 0.0), (1, 1.0)]}
    assert demand(ramps(None), ["early", "late"])[:, -1].tolist() == pytest.approx([0.5, 0.5])
    order = [r.source for r in mixed(frame(spark, rows), schedules=ramps).collect()]
    # Between straight ramps, the first quarter of training is 7/8 early, and the last 7/8 late.
    assert order[:100].count("early") == pytest.approx(87.5, abs=4)
    assert order[-100:].count("late") == pytest.approx(87.5, abs=4)


def test_odd_tables(spark):
    assert plan_mix(frame(spark, [])).count() == 0 and mixed(frame(spark, [])).count() == 0
    assert plan_mix(frame(spark, [(1, None), (2, "")])).where("taken = 0 and target = 0").count() == 2
    rows = [(1, "one two"), (1, "one two"), (None, "three four"), (3, "x " * 300_000)]
    docs = frame(spark, rows).selectExpr("*", "1 as size", "2 as target", "'z' as source_size", "'c' as copies")
    assert plan_mix(docs).groupBy().sum("taken").first()[0] == 300_006
    assert mixed(docs).columns == docs.columns and mixed(docs).count() == 4
    assert {(r.size, r.target, r.source_size, r.copies) for r in mixed(docs).collect()} == {(1, 2, "z", "c")}
