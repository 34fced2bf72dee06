"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import xxhash

from dispensary.llm import near_copies
from dispensary.llm.near_copies import keep_one_of_each, near_copy_groups, simhash

from tests.llm.texts import frame, words


def plain_simhash(text, k=3):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))]
    h = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(codes, radius=2):
    """codes: (id, fingerprint) pairs; the smallest id that each can reach."""
    root = list(range(len(codes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i][1] ^ codes[j][1]).count("1") <= radius:
                root[find(i)] = find(j)
    groups = {}
    for i, (d, _) in enumerate(codes):
        groups.setdefault(find(i), []).append(d)
    return {d: min(g) for g in groups.values() for d in g}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = words(rng, 900).split()
    rows = [(i, words(rng, rng.randint(1, 60))) for i in range(80)]
    for i in range(80, 140):  # near copies: one word changed in a long text
        copy = list(base)
        copy[rng.randrange(900)] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(200, rows[3][1]), (201, rows[3][1].upper()), (202, None), (203, ""), (204, " \t\n"), (205, "one"), (206, "ÉTÉ à")]
    codes = [(i, plain_simhash(t)) for i, t in rows]
    got = near_copy_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(codes)
    want = plain_groups(codes)
    assert {r.doc_id: r.component for r in got} == want
    kept = keep_one_of_each(frame(spark, rows)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values()))


def test_large_blocks_are_compared_in_tiles(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centre = int(rng.integers(2**63))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (300, 2))}
    codes = np.array(sorted(near | {int(x) for x in rng.integers(0, 2**63, 200)}), dtype=np.int64)
    monkeypatch.setattr(near_copies, "TILE", 16)
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 50)
    found = near_copies._candidates(spark.createDataFrame(pd.DataFrame({"code": codes})), 2).toPandas()
    linked = near_copies._linked(found, 2)
    groups = plain_groups([(int(c), int(c)) for c in codes])
    edges = {(int(c), int(c)) for c in codes} | set(zip(linked.a.tolist(), linked.b.tolist()))
    parent = dict(edges - {(c, c) for c, _ in edges})

    def top(c):
        while parent.get(c, c) != c:
            c = parent[c]
        return c

    by_top = {}
    for c in codes.tolist():
        by_top.setdefault(top(c), set()).add(c)
    by_group = {}
    for c, g in groups.items():
        by_group.setdefault(g, set()).add(c)
    assert sorted(map(sorted, by_top.values())) == sorted(map(sorted, by_group.values()))


def test_chains_of_links_form_one_group(spark):
    from dispensary.llm.components import components

    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_odd_tables(spark):
    assert near_copy_groups(frame(spark, [])).count() == 0
    rows = [(None, "same text here"), (4, "same text here"), (4, "same text here"), (9, "quite another text")]
    got = sorted((r.doc_id or 0, r.component) for r in near_copy_groups(frame(spark, rows)).collect())
    assert got == [(0, 4), (4, 4), (4, 4), (9, 9)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(frame(spark, rows)).collect()) == [0, 4, 9]
    docs = frame(spark, rows).selectExpr("*", "1 as fingerprint", "2 as code", "3 as block", "4 as component")
    assert near_copy_groups(docs).count() == 4 and "block" in keep_one_of_each(docs).columns


def test_long_text():
    text = " ".join(map(str, range(300_000)))
    assert simhash(text, 3) != 0
