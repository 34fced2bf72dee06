"""Mixing sources to target weights over the course of training."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.running import running_total
from dispensary.llm.text import WORD, keeping_columns

#: A source's weight over training: (progress from 0 to 1, weight) in ascending order,
#: straight lines between the points.
Schedule = Sequence[tuple[float, float]]

#: Training is cut into this many steps when schedules are integrated.
STEPS = 64


def cycled(weights: Sequence[float] = (5, 2, 1)) -> Callable[[list], dict]:
    """Constant weights dealt to the sources in order, starting over when they run out."""

    def schedules(sources: list) -> dict:
        return {s: [(0.0, float(weights[i % len(weights)]))] for i, s in enumerate(sources)}

    return schedules


def demand(schedules: Mapping[object, Schedule], sources: list) -> np.ndarray:
    """Cumulative share of all words that each source is asked for, after each step.

    At any moment a source gets its weight over the sum of weights.  One row a source,
    ``STEPS + 1`` columns; the last column sums to 1.
    """
    middle = (np.arange(STEPS) + 0.5) / STEPS
    rates = np.array([np.interp(middle, *np.array(schedules[s], dtype=float).T) for s in sources])
    total = rates.sum(axis=0)
    shares = np.divide(rates, total, out=np.full_like(rates, 1 / max(1, len(sources))), where=total > 0)
    return np.concatenate((np.zeros((len(sources), 1)), np.cumsum(shares / STEPS, axis=1)), axis=1)


def capped_targets(shares: np.ndarray, sizes: np.ndarray, budget: float, max_repeats: float) -> np.ndarray:
    """Words to take from each source: its share of the budget, at most ``max_repeats`` times its size.

    What a full source cannot give is shared again among the others by their shares.
    """
    limits, targets, full = sizes * float(max_repeats), np.zeros(len(sizes)), np.zeros(len(sizes), dtype=bool)
    while not full.all():
        weights = np.where(full, 0.0, shares)
        if weights.sum() <= 0:
            break
        targets = np.where(full, limits, max(0.0, budget - limits[full].sum()) * weights / weights.sum())
        over = ~full & (targets > limits)
        if not over.any():
            break
        full |= over
        targets = np.where(full, limits, targets)
    return targets


def _once(value: Column, formula: Callable[[Column], Column]) -> Column:
    """A formula of a value that is computed once, however often the formula uses it."""
    return F.get(F.transform(F.array(value), formula), F.lit(0))


def _position(fraction: Column) -> Column:
    """Invert a source's cumulative demand: the progress at which that fraction of it is reached."""
    curve = F.col("__curve")

    def within(step: Column) -> Column:
        low, high = F.get(curve, step), F.get(curve, step + 1)
        inside = F.when(high > low, (fraction - low) / (high - low)).otherwise(F.lit(0.0))
        return (step + inside) / STEPS

    return _once(F.least(F.size(F.filter(curve, lambda x: x <= fraction)), F.lit(STEPS)) - 1, within)


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    schedules: Callable[[list], Mapping[object, Schedule]] = cycled(),
    budget: float = 1.0,
    max_repeats: int = 3,
) -> DataFrame:
    """Decide how many words of each document training takes, and when.

    ``schedules`` gets the sources in code-point order (a null source last) and returns each
    one's weight over time.  The mix takes ``budget`` times all words.  Integrating a source's
    share of the weights gives its target; a source runs through its documents in a fixed
    random order, again and again until its target is met, but ``max_repeats`` times at most.
    A copy's training position is where the source's cumulative demand reaches the words
    before it.  The copy during which a source meets its target ends there.

    Returns the documents with ``size`` (words), ``source_size``, ``target`` (of the source),
    ``taken`` (words, repeats counted) and ``copies``, an array of (position, words), which
    replace columns of those names.  A null or blank text has size 0 and no copies.  The order
    is a hash of id and text, so reruns agree; repeated rows are taken separately.
    An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.withColumn("size", size)
    per_source = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    per_source.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-8", "surrogatepass")))
    names, sizes = [r.source for r in per_source], np.array([r.words for r in per_source], dtype=float)
    curves = demand(schedules(names), names) if names else np.zeros((0, STEPS + 1))
    targets = capped_targets(curves[:, -1], sizes, budget * sizes.sum(), max_repeats)
    rows = [
        (i, s, int(n), float(t), (c / c[-1] if c[-1] > 0 else c).tolist())
        for i, (s, n, t, c) in enumerate(zip(names, sizes, targets, curves))
    ]
    # One row a source: as small as the list of weights.
    known = docs.sparkSession.createDataFrame(
        rows, "__rank int, __source string, source_size bigint, target double, __curve array<double>"
    )
    sized = sized.drop("source_size", "target").join(F.broadcast(known), F.col(source_col).eqNullSafe(F.col("__source")))
    start = running_total(
        sized, "__rank", F.col("size"), F.xxhash64(id_col, text_col), "__start", sum(r.rows for r in per_source)
    )
    last = F.round("target").cast("bigint")

    def copy(begin: Column) -> Column:
        position = _once(F.try_divide(begin, F.col("target")), _position)
        return F.struct(position.alias("position"), F.least(F.col("size"), last - begin).alias("words"))

    begins = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: F.col("__start") + k * F.col("source_size"))
    copies = F.transform(F.filter(begins, lambda begin: (F.col("size") > 0) & (begin < last)), copy)
    return (
        start.withColumn("copies", copies)
        .withColumn("taken", F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, c: n + c["words"]))
        .drop("__rank", "__source", "__curve", "__start")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Takes the options of :func:`plan_mix` and returns the columns of ``docs``.  A document
    that a source's target cuts short is kept whole if at least half of it was due, else left out.
    """
    whole = F.filter("copies", lambda c: c["words"] * 2 >= F.col("size"))
    id_col = options.get("id_col", "doc_id")

    def ordered(own: DataFrame) -> DataFrame:
        return plan_mix(own, **options).withColumn("__at", F.explode(F.transform(whole, lambda c: c["position"]))).orderBy("__at", id_col)

    return keeping_columns(docs, ["size", "source_size", "target", "taken", "copies"], ordered)
