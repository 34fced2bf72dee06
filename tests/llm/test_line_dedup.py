"""Shared lines against a dictionary of lines."""

from __future__ import annotations

from collections import defaultdict

from dispensary.llm.line_dedup import drop_shared_lines

from tests.llm.texts import frame

BLANKS = " \t\n\x0b\x0c\r"


def lower(s):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def expected(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(BLANKS))].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keep = []
        for line in lines:
            key = lower(line.strip(BLANKS))
            shared = len(key) >= min_chars and len(holders[key]) >= min_docs
            if not shared or i == max(holders[key]):
                keep.append(line)
        out[i] = ("\n".join(keep), len(lines), len(lines) - len(keep))
    return out


def test_matches_dictionary(spark):
    footer, accent = "All rights reserved, Example Ltd.", "Überall steht diese lange Zeile"
    rows = [
        (1, f"one\n{footer}\ntwo"),
        (2, f"{footer.upper()}  \nthree\n\t{footer}"),
        (3, f"four\n{footer}\n{footer}"),
        (4, None),
        (5, ""),
        (6, f"{accent}\nshort\n\nshort"),
        (7, f"{accent}\nshort\n"),
        (8, f"{accent.lower()}\nshort"),  # another letter: umlauts keep their case
        (9, "\n".join([footer, "x" * 50_000] * 40)),
        (10, footer),
    ]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(frame(spark, rows)).collect()}
    assert got == expected(rows)
    assert got[3][2] == 2 and got[10][2] == 0 and got[6][2] == 0


def test_repeated_rows_and_missing_ids(spark):
    line = "a line that is long enough to count"
    rows = [(1, line), (1, line), (2, line), (None, line)]
    assert {r.text for r in drop_shared_lines(frame(spark, rows)).collect()} == {line}  # two documents only
    got = drop_shared_lines(frame(spark, [*rows, (3, line)])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (1, ""), (1, ""), (2, ""), (3, line)]


def test_no_rows_and_clashing_columns(spark):
    assert drop_shared_lines(frame(spark, [])).count() == 0
    docs = frame(spark, [(1, "x")]).selectExpr("*", "'keep' as key", "'old' as n_lines", "7 as pos", "9 as h1")
    row = drop_shared_lines(docs).first()
    assert (row.key, row.n_lines, row.pos, row.h1, row.text) == ("keep", 1, 7, 9, "x")
