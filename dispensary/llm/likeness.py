"""Document fingerprints whose agreement estimates how alike two texts are."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import ODD, mixed, word_hashes

#: Samples in a fingerprint; the standard error of a likeness is at most 0.5 / sqrt(SAMPLES).
SAMPLES = 64
#: Words in a shingle.
SHINGLE = 5
#: Weight of a single word against a shingle; single words keep short texts comparable.
WORD_WEIGHT = 0.2
#: Equally probable ranges of c, and of r, that the first bits of a term's hash choose from.
RANGES = 1 << 8
#: Terms sampled at a time.
BLOCK = 4096

_EMPTY = np.uint64(0x51ED270B9F2A3C77)


def _gamma(u: np.ndarray) -> np.ndarray:
    """The value below which a gamma-distributed number of shape 2 lies with probability u."""
    e = -np.log1p(-u)
    s = np.sqrt(2 * e)
    x = np.maximum(s * (1 + s * (1 / 3 + s / 36)), 1e-300)  # the beginning of the series that solves x - ln(1 + x) = e
    wrong, slope = x - np.log1p(x) - e, x / (1 + x)
    return x - wrong / (slope - wrong / (2 * x * (1 + x)))  # Halley's method: right to a probability of 2e-7


@lru_cache(maxsize=1)
def _bounds() -> tuple[np.ndarray, np.ndarray]:
    """For each range of c and r, a value that ln c - r does not fall below; for each sample, a multiplier."""
    edges = np.append(_gamma(np.arange(RANGES) / RANGES), np.inf)
    with np.errstate(divide="ignore"):
        least = np.log(edges[:-1])[:, None] - edges[1:]
    rng = np.random.Generator(np.random.PCG64(2011))
    return (least - 1e-4).astype(np.float32).ravel(), rng.integers(2**63, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sampled(hashes: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln a and t of terms with these hashes for a sample, and these logarithms of their weights."""
    fine = mixed(mixed(hashes) * ODD)
    later = mixed(fine * ODD + np.uint64(1))
    part = lambda x: (x.astype(np.float64) + 0.5) / 2**32
    ranges = np.stack((hashes >> np.uint64(56), hashes >> np.uint64(48) & np.uint64(0xFF)))
    c, r = _gamma((ranges + part(np.stack((fine >> np.uint64(32), fine & np.uint64(0xFFFFFFFF))))) / RANGES)
    b = part(later >> np.uint64(32))
    t = np.floor(logs / r + b)
    return np.log(c) - r * (t - b + 1), t


def weighted_terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text, as hashes, and their weights: shingles by count, words by a share of it."""
    words = word_hashes(text)
    if not len(words):
        return np.array([_EMPTY]), np.ones(1)
    size = min(SHINGLE, len(words))
    shingles = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        shingles = mixed(shingles * ODD + words[k : k + len(shingles)])
    terms, at = np.unique(np.concatenate((shingles, words)), return_inverse=True)
    weights = np.where(np.arange(len(at)) < len(shingles), 1.0, WORD_WEIGHT)
    return terms, np.bincount(at, weights)


def fingerprint(text: str | None) -> np.ndarray:
    """Consistent weighted samples of a text: ``SAMPLES`` numbers of 16 bits.

    For each sample, a term of weight w with gamma-distributed r and c and uniform b has
    t = floor(ln w / r + b) and ln a = ln c - r (t - b + 1); the term with the smallest a is
    sampled, together with its t.  Two texts draw the same sample with a probability equal to
    their generalised Jaccard similarity.  All texts without words are alike.

    r, c and b come from the term's own hash for the sample.  As ln a is at least ln c - r - ln w, they
    are computed only for terms whose first bits leave them a chance to fall below a limit.  The
    smallest a of a text is exponentially distributed with its total weight, so nearly all samples
    fall below the first limit; the others are drawn again with a higher one.
    """
    terms, weights = weighted_terms(text or "")
    logs = np.log(weights)
    bounds, multipliers = _bounds()
    chosen, waiting, limit = np.zeros(SAMPLES, dtype=np.uint64), np.arange(SAMPLES), np.log(6 / weights.sum())
    while len(waiting):
        low, found = np.full(len(waiting), np.inf), np.zeros(len(waiting), dtype=np.uint64)
        for i in range(0, len(terms), BLOCK):
            own, log = terms[i : i + BLOCK], logs[i : i + BLOCK]
            hashes = own[:, None] * multipliers[waiting]
            bound = bounds.take((hashes >> np.uint64(48)).view(np.int64), mode="clip")
            bound -= log.astype(np.float32)[:, None]
            at, sample = np.divmod(np.flatnonzero(bound <= np.minimum(low, limit).astype(np.float32)), len(waiting))
            value, t = _sampled(hashes[at, sample], log[at])
            before = low.copy()
            np.minimum.at(low, sample, value)
            less = (value == low[sample]) & (value < before[sample])
            found[sample[less]] = own[at[less]] + t[less].astype(np.int64).astype(np.uint64) * ODD
        chosen[waiting] = found
        waiting, limit = waiting[low > limit], limit + 2
    return (mixed(chosen) & np.uint64(0xFFFF)).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


ROWS = (
    "id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double, part int, edge string, text string"
)


def edited(text: str, following: str) -> str:
    """The text with its later half replaced by the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compared(doc: tuple, following: tuple) -> dict:
    """Figures of a document and the one after it; both are (id, text, fingerprint)."""
    (own_id, text, own), (_, next_text, next_own) = doc, following
    changed = edited(text, next_text)
    other = fingerprint(changed)
    return {
        "id": own_id, "n_chars": len(text), "edited_sha256": sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": own.tobytes(), "edited_fingerprint": other.tobytes(),
        "near_edited": likeness(own, other), "near_next": likeness(own, next_own),
    }


def _frame(rows: list[dict]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=[c.split()[0] for c in ROWS.split(", ")], dtype=object)
    return found.astype({"id": "Int64", "n_chars": "Int64", "part": "Int32", "near_edited": "float64", "near_next": "float64"})


def _doc(doc_id: object, text: object) -> tuple:
    text = text if isinstance(text, str) else ""
    return None if pd.isna(doc_id) else int(doc_id), text, fingerprint(text)


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each document of a sorted partition with the next; the first and last texts go along."""
    part, before = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["id"], batch["text"]):
            doc = _doc(doc_id, text)
            if before is None:
                rows.append({"id": doc[0], "text": doc[1], "part": part, "edge": "first"})
            else:
                rows.append(_compared(before, doc))
            before = doc
        yield _frame(rows)
    if before is not None:
        yield _frame([{"id": before[0], "text": before[1], "part": part, "edge": "last"}])


def _across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        columns = zip(batch["id"], batch["text"], batch["next_text"])
        yield _frame([_compared(_doc(i, text), _doc(None, following)) for i, text, following in columns])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, and compare it with an edited version and with the next document.

    Documents are taken in ascending order of their ids (null first, equal ids by a hash of the
    text), and the last is followed by the first.  The edited version has the later half of the
    code points replaced by the beginning of the next document.

    Texts are shuffled once, into ranges of ids.  Only the first and the last text of each range
    are kept to compare across ranges.

    Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` (binary),
    ``near_edited`` and ``near_next`` (0 to 1).  A null text counts as empty.  Repeated rows are
    documents of their own.  A single document is followed by itself.
    An empty table gives no rows.
    """
    order = [F.col("id"), F.xxhash64("text")]
    ranged = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).repartitionByRange(*order)
    # As text, ids stay exact: pandas turns numbers next to a missing one into floats.
    ordered = ranged.sortWithinPartitions(*order).select(F.col("id").cast("string").alias("id"), "text")
    found = ordered.mapInPandas(_neighbours, ROWS).checkpoint()
    parts = sorted(r.part for r in found.where("edge = 'first'").select("part").collect())  # one a partition
    follows = docs.sparkSession.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next int")
    first = found.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("next_text"))
    last = found.where("edge = 'last'").select(F.col("id").cast("string").alias("id"), "text", "part").join(follows, "part").join(first, "next")
    across = last.select("id", "text", "next_text").mapInPandas(_across, ROWS)
    return found.where("edge IS NULL").unionByName(across).drop("part", "edge", "text").withColumnRenamed("id", id_col)
