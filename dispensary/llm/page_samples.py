"""Labelled web pages to train the extraction model on.

The pages are invented: layouts as sites commonly have them, filled with random words.  What
belongs to the article is inside an element with the attribute ``data-main``.
"""

from __future__ import annotations

import random
import re

#: {w}: a few words; {s}: a sentence or two; {p}: a paragraph; {t}: a heading; {*x}: x several times.
LAYOUTS = [
    """<body><header><a href="/">{w}</a><p>{s}</p></header><nav><ul>{*<li><a href="/x">{w}</a></li>}</ul></nav>
    <article data-main><h1>{t}</h1>{*<p>{p}</p>}<p>{w}</p>{*<p>{p}</p>}</article>
    <aside><h3>{t}</h3><p>{s}</p>{*<a href="/y">{w}</a>}</aside><footer>&copy; {w} &middot; {s}</footer></body>""",
    """<body><div id="menu">{*<a href="/x">{w}</a> }</div><div class="ad">{s}</div>
    <div id="content"><div data-main><h2>{t}</h2>{*<p>{p}</p>}<ul>{*<li>{s}</li>}</ul>{*<p>{p}</p>}</div></div>
    <div class="comments"><h3>{t}</h3>{*<div class="comment"><b>{w}</b><p>{s}</p></div>}</div><div id="footer">{s} <a href="/z">{w}</a></div></body>""",
    """<body><div class="cookie-notice"><p>{s}</p><button>{w}</button></div><div class="header">{w}<form><label>{w}</label><input></form></div>
    <main><div class="post" data-main><h1>{t}</h1>{*<p>{p}</p>}<blockquote>{s}</blockquote><p>{w}</p><h2>{t}</h2>{*<p>{p}</p>}</div>
    <div class="related"><h4>{t}</h4><ul>{*<li><a href="/r">{w} {w}</a></li>}</ul></div></main>
    <section id="comments">{*<p>{s}</p>}<form><p>{s}</p><button>{w}</button></form></section><footer><p>{s}</p></footer></body>""",
    """<body><table><tr><td class="sidebar">{*<p><a href="/x">{w}</a></p>}<p>{s}</p></td>
    <td class="article-text" data-main><h1>{t}</h1>{*<p>{p}</p>}<table><tr><td>{w}</td><td>{w}</td></tr></table><pre>{s}</pre></td></tr></table>
    <div class="banner advert"><p>{s}</p></div><p class="copyright">&copy; {w}</p></body>""",
    """<body><nav class="breadcrumb"><a href="/">{w}</a></nav><div class="sponsored ad">{p}</div>
    <article data-main><h1>{t}</h1><p>{s}</p><p>{w}</p></article><div class="notice">{s}</div>
    <div class="share">{*<a href="/s">{w}</a>}</div><footer>{p}</footer></body>""",
    """<body><div class="topbar">{w} | {w} | {w}</div><div class="warning notice"><p>{p}</p></div>
    <div data-main><h1>{t}</h1>{*<div>{p}</div>}<h3>{t}</h3>{*<div>{s}</div>}</div>
    <div class="newsletter"><p>{s}</p><form>{w}<button>{w}</button></form></div><div class="site-footer"><div>{s}</div><div>{w}</div></div></body>""",
    """<body><header><h1>{t}</h1><nav>{*<a href="/x">{w}</a>}</nav></header><div class="ad">{s}</div>
    <article data-main><h1>{t}</h1><p>{p}</p></article><aside class="ads"><p>{p}</p></aside><section class="reader-comments">{*<article class="comment"><p>{p}</p></article>}</section>
    <footer>{s}<br>{s}</footer></body>""",
]


def _text(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeiourstlnmdcé", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def labelled_pages(number: int = 140, seed: int = 7) -> list[str]:
    """Pages in all layouts by turns."""
    rng = random.Random(seed)

    def sentence(low: int, high: int) -> str:
        return f"{_text(rng, low, high)}.".capitalize()

    fill = {
        "w": lambda: _text(rng, 1, 3),
        "t": lambda: _text(rng, 2, 9).capitalize(),
        "s": lambda: " ".join(sentence(3, 14) for _ in range(rng.randint(1, 2))),
        "p": lambda: " ".join(sentence(1, 18) for _ in range(rng.randint(1, 7))),
    }
    pages = []
    for k in range(number):
        page = re.sub(r"\{\*(.*?>)\}", lambda m: m[1] * rng.randint(1, 5), LAYOUTS[k % len(LAYOUTS)], flags=re.S)
        pages.append(re.sub(r"\{(\w)\}", lambda m: fill[m[1]](), page))
    return pages
