"""Main text of web pages: a linear-chain conditional random field over blocks of text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.page_samples import labelled_pages

#: Tags that neither begin nor end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of a page.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that can stand in a head; any other one, or text, ends it, as its end tag can be left out.
IN_HEAD = frozenset("html base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements that another one of the same kind ends, up to the given containers.
CLOSED_BY_NEXT = {"p": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page, with the features that it adds to those of the elements around it."""

    tag: str
    around: Element | None
    added: tuple[str, ...]
    main: bool


@dataclass(slots=True)
class Block:
    """A run of text between two block tags, with the innermost element around it."""

    text: str
    element: Element | None
    linked: int

    @property
    def main(self) -> bool:
        return self.element is not None and self.element.main


class Blocks(HTMLParser):
    """Cuts a page into its leaf blocks in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()
        self.seen: set[str] = set()
        self.parts: list[str] = []
        self.links = self.linked = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.open[-1] if self.open else None, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (tag not in IN_HEAD and self.in_head()):
            self.close_to("head", ())
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        self.links = 0
        if tag in CLOSED_BY_NEXT:
            self.close_to(tag, CLOSED_BY_NEXT[tag].split())
        elif self.open and self.open[-1].tag == "p":
            self.close_to("p", ())
        given = dict(attrs)
        words = re.findall(r"[a-z]+", f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        around = self.open[-1] if self.open else None
        added = {f"in {tag}", *(f"named {w}" for w in words)} - self.seen
        self.seen |= added
        self.open.append(Element(tag, around, tuple(added), "data-main" in given or bool(around and around.main)))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1].tag == "head"

    def close_to(self, tag: str, containers: Iterable[str]) -> None:
        """Close the innermost open ``tag`` and all inside it, unless a container lies between."""
        if not self.count[tag]:
            return
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k].tag == tag:
                for closed in self.open[k:]:
                    self.count[closed.tag] -= 1
                    self.seen.difference_update(closed.added)
                    self.hidden -= closed.tag in HIDDEN
                del self.open[k:]
                return
            if self.open[k].tag in containers:
                return

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        self.close_to(tag, ())

    def handle_data(self, data):
        if self.in_head() and not data.isspace():
            self.close_to("head", ())
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)  # as browsers do


def blocks_of(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def surroundings(element: Element | None) -> Iterator[Element]:
    """The element and those around it, from the inside out."""
    while element:
        yield element
        element = element.around


def features(block: Block, before: Block | None) -> list[str]:
    """What the model sees of a block itself; elements around it and their class names come on top."""
    words = block.text.count(" ") + 1
    element = block.element
    found = [f"is {element.tag if element else ''}", f"words {min(7, words.bit_length())}", f"linked {4 * block.linked // len(block.text)}"]
    if block.text[-1] in ".!?:;\"'":
        found.append("ends a sentence")
    if "©" in block.text or "|" in block.text:
        found.append("copyright or bar")
    if before and (before.element and before.element.around) is (element and element.around):
        found.append("beside the last")
    return found


@dataclass(frozen=True)
class Field:
    """Weights for "belongs to the article": of features, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks, by the Viterbi algorithm."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out = into = 0.0
        origins, before = [], None
        around: dict[Element | None, float] = {None: 0.0}  # each element is added up once, however deep
        for block in blocks:
            fresh = list(takewhile(lambda e: e not in around, surroundings(block.element)))
            for element in reversed(fresh):
                around[element] = around[element.around] + sum(self.weights.get(f, 0.0) for f in element.added)
            score = around[block.element] + sum(self.weights.get(f, 0.0) for f in features(block, before))
            if before is None:  # nothing precedes the first block
                from_in, out, into = (False, False), 0.0, score
            else:
                from_in = (into + leave > out + stay_out, into + stay_in > out + enter)
                out, into = max(out + stay_out, into + leave), max(out + enter, into + stay_in) + score
            origins.append(from_in)
            before = block
        labels, state = [], into > out
        for from_in in reversed(origins):
            labels.append(bool(state))
            state = from_in[state]
        return labels[::-1]


def train(pages: Iterable[str], steps: int = 150, penalty: float = 0.02) -> Field:
    """Fit a field to labelled pages by maximum likelihood, with forward and backward sums.

    A page is HTML in which elements with the attribute ``data-main`` hold the article.  All pages
    are processed side by side, padded to the longest.
    """
    found = [blocks_of(p) for p in pages]
    names: dict[str, int] = {}
    seen = lambda b, p: [*features(b, p), *(f for e in surroundings(b.element) for f in e.added)]
    rows = [[[names.setdefault(f, len(names)) for f in seen(b, p)] for b, p in zip(page, [None, *page])] for page in found]
    n, longest = len(found), max(map(len, found))
    x = np.zeros((n, longest, len(names)))
    y, real = np.zeros((n, longest), dtype=int), np.zeros((n, longest), dtype=bool)
    for i, page in enumerate(rows):
        real[i, : len(page)] = True
        y[i, : len(page)] = [b.main for b in found[i]]
        for j, own in enumerate(page):
            x[i, j, own] = 1
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    seen_w, seen_moves = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    pairs = real[:, 1:]
    known = np.stack([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(steps):
        local = np.stack((np.zeros((n, longest)), x @ w), axis=2)
        ahead, behind = local.copy(), np.zeros((n, longest, 2))
        for t in range(1, longest):
            ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
        for t in range(longest - 2, -1, -1):
            later = np.logaddexp.reduce(moves + (local[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None], later, 0)
        both = ahead + behind
        total = np.logaddexp.reduce(both[:, 0], axis=1)
        inside = np.where(real, np.exp(both[:, :, 1] - total[:, None]), 0)
        steps_in = ahead[:, :-1, :, None] + moves + (local + behind)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.where(pairs[:, :, None, None], np.exp(np.minimum(steps_in, 0)), 0).sum(axis=(0, 1))
        slope_w = np.einsum("ij,ijk->k", y * real - inside, x) / n - penalty * w
        slope_moves = (known - expected) / n - penalty * moves
        seen_w, seen_moves = seen_w + slope_w**2, seen_moves + slope_moves**2
        w, moves = w + 0.5 * slope_w / np.sqrt(seen_w), moves + 0.5 * slope_moves / np.sqrt(seen_moves)
    return Field(dict(zip(names, w.tolist())), tuple(map(tuple, moves.tolist())))


@lru_cache(maxsize=1)
def default_field() -> Field:
    """The field trained on the labelled pages that come with the library."""
    return train(labelled_pages())


def main_text(html: str | None, field: Field) -> str:
    """The article's blocks, one a line."""
    blocks = blocks_of(html or "")
    return "\n".join(b.text for b, main in zip(blocks, field.decode(blocks)) if main)


def extract(pages: DataFrame, html_col: str = "html", field: Field | None = None) -> DataFrame:
    """Add ``text``, the main text of every page, which replaces a column of that name.

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line ends in page order.  A null or empty page, or one without an article, has
    an empty text.  Pages are independent, so repeated rows give repeated results,
    and an empty table gives no rows.
    """
    field = field or default_field()

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: main_text(x if isinstance(x, str) else None, field)).astype(object)

    return pages.withColumn("text", texts(html_col))
