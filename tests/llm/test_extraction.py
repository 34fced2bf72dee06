"""Main text of pages: held-out labelled pages, and odd markup."""

from __future__ import annotations

import time
from itertools import product

import pytest

from dispensary.llm.extraction import blocks_of, default_field, extract, features, main_text, surroundings
from dispensary.llm.page_samples import labelled_pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{x:1}</style><script>var a="<p>no</p>";</script></head>
<body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">Blog</a></li></ul></nav><!-- ad --><div class="ad">Buy this now.</div>
<article><h1>Salt &amp; pepper</h1><p><b>First   part<br>goes
on.<p>Second &eacute;t&#233; &lt;p&gt;.</p><p>Third.</p></article><footer>&copy; example.org &middot; All rights.</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE, default_field()) == "Salt & pepper\nFirst part goes on.\nSecond été <p>.\nThird."


@pytest.mark.parametrize("end", ["<body>", ""])
def test_head_without_end_tag(end):
    page = PAGE.replace("</head>\n<body>", end)
    assert main_text(page, default_field()) == main_text(PAGE, default_field())
    assert [b.text for b in blocks_of("<head><title>T</title><meta name=a>Text <b>goes</b> on")] == ["Text goes on"]


def test_decoding_finds_the_best_labelling():
    field = default_field()
    found = [blocks_of(page) for page in labelled_pages(7, seed=5)]
    for blocks in [page[k : k + 9] for page in found for k in (0, 3, 6)]:
        scores = [
            sum(field.weights.get(f, 0.0) for f in [*features(b, p), *(f for e in surroundings(b.element) for f in e.added)])
            for b, p in zip(blocks, [None, *blocks])
        ]

        def total(labels):
            moves = sum(field.moves[a][b] for a, b in zip(labels, labels[1:]))
            return moves + sum(s for s, own in zip(scores, labels) if own)

        best = max(map(total, product((0, 1), repeat=len(blocks))))
        assert total(tuple(map(int, field.decode(blocks)))) == pytest.approx(best)


def test_time_does_not_grow_with_depth():
    named = "".join(f'<div class="{"".join(chr(97 + int(d)) for d in str(k))}">x' for k in range(20_000))
    for page in ("<div>x" * 20_000, "<div>" * 20_000 + "</p>x" * 20_000, named):
        start = time.process_time()
        main_text(page, default_field())
        assert time.process_time() - start < 5  # took minutes when each block looked at all elements around it


def test_held_out_pages():
    wrong = total = 0
    for page in labelled_pages(210, seed=1234):
        blocks = blocks_of(page)
        wrong += sum(label != b.main for label, b in zip(default_field().decode(blocks), blocks))
        total += len(blocks)
    assert wrong < 0.02 * total


@pytest.mark.parametrize("html", [None, "", "<", "<p", "<![x]>", "<![CDATA[x", "<!--", "<script>x", "</p></div>", "&#xFFFFFFFF;", "<p>" * 5000, "<div>" * 3000])
def test_broken_markup_is_read(html):
    assert isinstance(main_text(html, default_field()), str)


def test_table_of_pages(spark):
    long = PAGE.replace("Third.", "Third sentence here. " * 50_000)
    rows = [(1, "u", PAGE, "old"), (2, None, None, None), (3, "u", "", ""), (4, "u", long, None), (1, "u", PAGE, "old")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = extract(pages).collect()
    assert [len(r.text) > 0 for r in got] == [True, False, False, True, True] and got[0].text == got[4].text
    assert len(got[3].text) > 1_000_000
    assert extract(pages.limit(0)).count() == 0
