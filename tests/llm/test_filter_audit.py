"""The audit against filters applied one after the other, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations
from math import factorial

from dispensary.llm.filter_audit import audit_filters, path_counts, text_filters

from tests.llm.texts import frame, words

NAMES = dict(zip("ABCDE", ["few_words", "repetitive", "shouting", "markup", "copy"]))


def fails(text, copied):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    checks = [len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * capitals > 5 * len(text), bool(re.search("[#$%&*|]", text)), copied]
    return {k for k, bad in zip("ABCDE", checks) if bad}


def plain(rows, order):
    """Apply the filters in order to (part, failed filters, good) rows of one part."""
    left, out = list(rows), []
    for f in order:
        lost = [r for r in left if f in r[0]]
        left = [r for r in left if f not in r[0]]
        redundant = sum(f in r[0] for r in rows) - len(lost)
        out.append((len(left), len(lost), redundant, sum(r[0] == {f} for r in rows), sum(r[1] for r in lost)))
    return out


def test_equals_applying_all_orders(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(220):
        t = words(rng, rng.choice([5, 49, 50, 51, 90]), vocabulary=rng.choice([30, 4000]))
        texts.append((t.upper() if rng.random() < 0.3 else t) + rng.choice(["", "", " #", " | é"]))
    texts += [None, "", "", "z" * 300_000, " ".join(f"w{i}" for i in range(120_000))] + texts[:40] + ["same text"] * 150
    rows = [(i, t, rng.choice(["a", "b", "b", None])) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = frame(spark, rows).selectExpr("*", "doc_id % 3 = 0 as good", "1 as copy", "2 as part", "3 as removed")
    got = audit_filters(text_filters(docs), NAMES, "source", {"good_lost": "good"}).collect()
    first = {}
    for i, t, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(t or "", i)
    judged = {}
    for i, t, s in rows:
        judged.setdefault(s, []).append((fails(t, first[t or ""] < i), i % 3 == 0))
    assert len(got) == 3 * 120 * 5
    by_key = {(r.source, r.filter_order, r.step): r for r in got}
    for s, own in judged.items():
        every = {o: plain(own, o) for o in map("".join, permutations("ABCDE"))}
        shapley = {f: sum(steps[o.index(f)][1] for o, steps in every.items()) for f in "ABCDE"}
        for o, steps in every.items():
            for k, want in enumerate(steps):
                assert tuple(by_key[s, o, k + 1])[3:] == (*want, shapley[o[k]])


def test_path_counts():
    paths = path_counts(4)
    assert len(paths) == 32 and all(sum(n for (_, f), n in paths.items() if f == k) == factorial(4) for k in range(4))
    assert paths[0, 2] == 6 and paths[0b0011, 2] == 2 and paths[0b1011, 2] == 6


def test_copies_follow_ids(spark):
    rows = [(5, "t"), (5, "t"), (9, "t"), (None, "t"), (3, None), (4, ""), (7, "u"), (7, "t")]
    got = sorted((r.doc_id or 0, r.copy) for r in text_filters(frame(spark, rows)).collect())
    assert got == [(0, False), (3, False), (4, True), (5, False), (5, False), (7, False), (7, True), (9, True)]


def test_odd_tables(spark):
    assert audit_filters(text_filters(frame(spark, [])), NAMES, "source").count() == 0
    flags = spark.createDataFrame([("x", None, True), ("x", False, True), ("x", True, None)], "part string, a boolean, b boolean")
    got = {tuple(r) for r in audit_filters(flags, {"A": "a", "B": "b"}, "part").collect()}
    assert got == {("x", "AB", 1, 2, 1, 0, 1, 2), ("x", "AB", 2, 0, 2, 0, 2, 4), ("x", "BA", 1, 1, 2, 0, 2, 4), ("x", "BA", 2, 0, 1, 0, 1, 2)}
