"""Licence notices against a comparison of every block with every template."""

from __future__ import annotations

import random
import re

from dispensary.llm.license_scan import PHRASES, TEMPLATES, find_licenses

from tests.llm.texts import frame, words

LONGEST = max(len(t.split()) for _, t in TEMPLATES)


def plain(text, containment=0.9):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    labels, closest = set(base), 1.0 if base else 0.0
    for i in range(0, max(len(w), 1), LONGEST):
        block = set(w[i : i + 2 * LONGEST])
        for label, t in TEMPLATES:
            share = len(block & set(t.split())) / len(set(t.split()))
            if share >= containment - 1e-12:
                labels.add(label)
                closest = max(closest, share)
    return len(w), sorted(places), sorted(base), sorted(labels), round(closest, 9)


def test_equals_comparing_everything(spark):
    rng = random.Random(12)
    vocabulary = sorted({w for _, t in TEMPLATES for w in t.split()})
    texts = [None, "", " \n", "Under the MIT-License", "cc by nc cc BY\nnc, CC by", "KELVIN K under the mit licenseé"]
    for _ in range(300):
        notice = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            notice[rng.randrange(len(notice))] = rng.choice(vocabulary)
        around = [words(rng, rng.randint(0, 70)) if rng.random() < 0.6 else " ".join(rng.choices(vocabulary, k=40)) for _ in range(2)]
        texts.append(f"{around[0]}\n{rng.choice([', ', ' '])} {' '.join(notice).title()}. {around[1]}")
    texts += [words(rng, 60_000) + " Released under the MIT License. " + words(rng, 500), texts[10], texts[10]]
    got = {r.doc_id: r for r in find_licenses(frame(spark, enumerate(texts))).collect()}
    found = set()
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, sorted(r.places), r.base_labels, r.labels, round(r.score, 9)) == plain(t), t
        found |= set(r.labels)
    assert found == {label for label, _ in TEMPLATES}


def test_notices_without_a_known_phrase(spark):
    texts = {
        1: "This work is licensed under the GNU General Public License, version 3.",
        2: "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        3: "The licence fee for public swimming pools is under general review.",
        4: "Sie kam mit dem Zug. The driver held a license under the old rules.",
    }
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(frame(spark, texts.items())).collect()}
    assert got == {1: (["gpl"], 1.0), 2: (["bsd"], 1.0), 3: ([], 0.0), 4: ([], 0.0)}


def test_runs_without_python(spark):
    plan = find_licenses(frame(spark, [(1, "cc by nc")]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_odd_tables(spark):
    assert find_licenses(frame(spark, [])).count() == 0
    docs = frame(spark, [(1, "cc by nc"), (1, "cc by nc"), (None, "x"), (2**60 + 1, None)]).selectExpr(
        "*", "1 as row", "2 as words", "3 as labels", "4 as n_words"
    )
    got = find_licenses(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.labels) for r in got) == [(0, 1, []), *2 * [(1, 3, ["cc-by-nc"])], (2**60 + 1, 0, [])]
    assert find_licenses(docs, templates=[], phrases={}).where("score > 0").count() == 0
