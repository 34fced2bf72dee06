"""A quality classifier trained without labels, from heuristics that overlap."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import keeping_columns

#: Hashed features of a text.
WIDTH = 256
#: Documents that the scorer is trained on: those with the smallest hash of their text.
TRAINING_ROWS = 8_192
#: Words among which repetition is measured: any text repeats its words in the long run.
STRETCH = 1_000
#: Character classes: letters, capitals, digits, space, new line, then single marks.
LETTER, CAPITAL, DIGIT, SPACE, LINE, STOP, OTHER = range(7)
MARKS = "!|#*$%&<>"

_CLASS = np.full(256, OTHER, dtype=np.int64)
_CLASS[97:123] = _CLASS[128:] = LETTER
_CLASS[65:91] = CAPITAL
_CLASS[48:58] = DIGIT
_CLASS[[32, 9, 11, 12, 13]] = SPACE
_CLASS[10] = LINE
_CLASS[[ord(c) for c in ".,;:?'-"]] = STOP
_CLASS[[ord(c) for c in MARKS]] = range(OTHER + 1, OTHER + 1 + len(MARKS))
#: Bucket of each run of three classes.
_BUCKET = (np.arange(16**3, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.int64)

#: The heuristics.  Each votes "poor" (1) above its limit, else "fine" (0).  Every kind of
#: fault is seen by two or more of them, from which their error rates can be told.
LIMITS = {
    "symbols per word": 0.15,
    "share of words that end in a symbol": 0.15,
    "share of capitals": 0.5,
    "share of words that begin with two capitals": 0.5,
    "exclamation marks per word": 0.15,
    "share of words repeated at once": 0.1,
    "share of words that occurred before": 0.85,
}
_SYMBOLS = frozenset(MARKS[1:].encode())


def measures(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """What the heuristics measure, and the hashed features that the scorer sees.

    Features are the frequencies of runs of three character classes and, in one more bucket
    each, the shares of words that repeat the word before them or occurred earlier in the
    same stretch of ``STRETCH`` words.  A text without words measures 0 throughout.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, features = raw.split(), np.zeros(WIDTH + 2, dtype=np.float32)
    if not words:
        return np.zeros(len(LIMITS)), features
    kinds = _CLASS[np.frombuffer(raw, dtype=np.uint8)]
    count = np.bincount(kinds, minlength=16)
    n, letters = len(words), count[LETTER] + count[CAPITAL]
    repeated, seen = sum(map(eq, words, words[1:])) / n, 1 - sum(len(set(words[i : i + STRETCH])) for i in range(0, n, STRETCH)) / n
    found = np.array(
        [
            count[OTHER + 2 :].sum() / n,
            sum(w[-1] in _SYMBOLS for w in words) / n,
            count[CAPITAL] / max(1, letters),
            sum(w[:2].isupper() and len(w) > 1 for w in words) / n,
            count[OTHER + 1] / n,
            repeated,
            seen,
        ]
    )
    if len(kinds) > 2:
        runs = _BUCKET[kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]]
        features[:WIDTH] = np.sqrt(np.bincount(runs, minlength=WIDTH) / len(runs))
    features[WIDTH:] = np.sqrt(repeated), max(0.0, seen - 0.5)
    return found, features


def votes(found: np.ndarray) -> int:
    """The heuristics' votes as the bits of one integer."""
    return int((found > np.array(list(LIMITS.values()))) @ (1 << np.arange(len(LIMITS))))


def posterior(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How probably documents with each pattern of votes are poor, by expectation-maximisation.

    ``patterns`` has a row of 0/1 votes for each pattern seen.  Each heuristic has two unknown
    rates: how often it votes "poor" on poor documents, and on fine ones.  Rates and posteriors
    are estimated in turn, starting from "poor if anyone says so".
    """
    poor = np.where(patterns.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        weights = np.stack((counts * (1 - poor), counts * poor))
        rates = (weights @ patterns + 0.1) / (weights.sum(axis=1, keepdims=True) + 1.0)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(prior) + patterns @ np.log(rates).T + (1 - patterns) @ np.log(1 - rates).T
        new = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        if np.abs(new - poor).max() < 1e-9:
            break
        poor = new
    return poor


def fit_scorer(features: np.ndarray, poor: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, the intercept last; accelerated gradient descent."""
    x = np.column_stack((features, np.ones(len(features)))).astype(np.float64)
    w, step = np.zeros(x.shape[1]), 4.0 / max(1e-9, np.square(x).sum(axis=1).mean())
    ahead = w
    for t in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - poor
        new = ahead - step * (x.T @ error / len(x) + 1e-5 * ahead)
        ahead, w = new + t / (t + 3) * (new - w), new
    return w


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``quality``, the probability that a document is fine, and ``kept`` (at least ``threshold``).

    All documents are put to the heuristics, and the counts of their vote patterns (at most
    2 to the number of heuristics) give each pattern's posterior.  These train the scorer on
    ``TRAINING_ROWS`` documents, and the scorer judges all documents.  Equal texts get equal
    results; a null or blank text has no sign of poor quality and gets the intercept's score.
    The two columns replace columns of those names.  No rows give no rows.
    """

    @F.pandas_udf("int")
    def vote(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([votes(measures(x if isinstance(x, str) else None)[0]) for x in batch], dtype="int32")

    voted = docs.select(F.xxhash64(text_col).alias("hash"), vote(text_col).alias("votes")).checkpoint()
    seen = voted.groupBy("votes").count().toPandas()
    if seen.empty:
        return docs.withColumns({"quality": F.lit(None).cast("double"), "kept": F.lit(None).cast("boolean")})
    bits = (seen["votes"].to_numpy()[:, None] >> np.arange(len(LIMITS))) & 1
    poor = dict(zip(seen["votes"], posterior(bits, seen["count"].to_numpy(dtype=float))))
    last = voted.select("hash").distinct().orderBy("hash").limit(TRAINING_ROWS).agg(F.max("hash")).first()[0]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: measures(x if isinstance(x, str) else None)[1].tobytes())

    sample = (
        docs.where(F.xxhash64(text_col) <= last)
        .select(F.col(text_col).alias("text")).distinct()
        .select(vote("text").alias("votes"), features("text").alias("features"))
        .toPandas()
    )
    known = np.frombuffer(b"".join(sample["features"]), dtype=np.float32).reshape(len(sample), -1)
    weights = fit_scorer(known, sample["votes"].map(poor).to_numpy(dtype=float))

    @F.pandas_udf("double")
    def fine(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            raw = [measures(x if isinstance(x, str) else None)[1] @ weights[:-1] + weights[-1] for x in batch]
            yield pd.Series(1 / (1 + np.exp(np.clip(raw, -500, 500))), dtype="float64")

    return docs.withColumn("quality", fine(text_col)).withColumn("kept", F.col("quality") >= threshold)


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that :func:`score_quality` keeps, with the columns of ``docs``."""
    return keeping_columns(docs, ["quality", "kept"], lambda own: score_quality(own, **options).where("kept"))
