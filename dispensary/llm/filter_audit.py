"""How filters interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.llm.text import BLANKS


def text_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its text, and with one boolean column for each of five common text filters.

    * ``few_words``: under 50 words
    * ``repetitive``: under 65 distinct words per 100 words
    * ``shouting``: over 5 capital letters A-Z per 100 characters
    * ``markup``: any of ``#$%&*|``
    * ``copy``: the text equals that of a document with a smaller id

    A null text is empty.  Rows of one id are not copies of each other, and a row without an id is
    never a copy.  Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, f"[{BLANKS}]+", -1), "")
    capitals = F.char_length("__text") - F.char_length(F.regexp_replace("__text", "[A-Z]+", ""))
    others = [c for c in docs.columns if c not in (text_col, "few_words", "repetitive", "shouting", "markup", "copy")]
    # The word array is computed once below the conditions: several of them use it.
    judged = docs.select(*others, text.alias("__text"), words.alias("__words")).select(
        *others,
        F.sha2("__text", 256).alias("__digest"),
        (F.size("__words") < 50).alias("few_words"),
        (100 * F.size(F.array_distinct("__words")) < 65 * F.size("__words")).alias("repetitive"),
        (100 * capitals > 5 * F.char_length("__text")).alias("shouting"),
        F.col("__text").rlike("[#$%&*|]").alias("markup"),
    ).checkpoint()
    # Joined by id, which spreads a text with many copies over all tasks.
    firsts = judged.groupBy("__digest").agg(F.min(id_col).alias(id_col)).withColumn("__first", F.lit(True))
    copy = F.col(id_col).isNotNull() & F.col("__first").isNull()
    return judged.join(firsts, [id_col, "__digest"], "left").withColumn("copy", copy).drop("__digest", "__first")


def path_counts(n: int) -> dict[tuple[int, int], int]:
    """In how many orders of ``n`` filters each filter comes right after each set of others.

    The sets form a lattice, in which adding a filter is an edge and an order is a path from the empty
    set (0) to the full one.  Counting forward gives the paths that reach a set, counting backward
    those that leave it; an edge lies on the product of both.  Keys are (set as bits, filter).
    """
    full = (1 << n) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    edges = [(state, f) for state in range(full) for f in range(n) if not state >> f & 1]
    for state, f in edges:  # a set has a larger number than any of its subsets
        reaching[state | 1 << f] += reaching[state]
    for state, f in reversed(edges):
        leaving[state] += leaving[state | 1 << f]
    return {(state, f): reaching[state] * leaving[state | 1 << f] for state, f in edges}


def _table(rows: list[tuple], **columns: str) -> Column:
    """Constant rows as an array of structs."""
    return F.array(*(F.struct(*(F.lit(v).cast(t).alias(c) for v, (c, t) in zip(r, columns.items()))) for r in rows))


def audit_filters(docs: DataFrame, filters: dict[str, str], part_col: str, watched: dict[str, str] | None = None) -> DataFrame:
    """What each filter does at each place of every order in which the filters can be applied.

    ``filters`` maps a one-letter name to the boolean column that says whether a document fails it
    (null: it does not); up to seven filters are practical, as all orders are listed.  ``watched`` maps
    output columns to boolean columns of documents whose loss matters.

    Documents are reduced to counts per part and set of failed filters.  From these come the
    removals on each edge of the lattice of applied filters, and from the edges both every order's
    steps and the Shapley values.

    Returns, for each value of ``part_col``, order and step (from 1), counts of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing the filter, but removed earlier),
    ``unique_fails`` (failing this filter alone), the watched ones removed, and ``shapley``: the filter's
    removals summed over all orders.  Without documents there are no rows.
    """
    letters, watched = list(filters), watched or {}
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << f) for f, c in enumerate(filters.values())), F.lit(0))
    counts = docs.groupBy(F.col(part_col).alias("part"), mask.alias("fails")).agg(
        F.count(F.lit(1)).alias("all"), *(F.count_if(F.col(c)).alias(f"watched {c}") for c in watched.values())
    )
    paths = path_counts(len(letters))
    edges = _table([(s, f, n) for (s, f), n in paths.items()], state="int", filter="int", orders="bigint")
    fails = F.expr("fails >> filter & 1 = 1")
    alive = F.expr("fails & state = 0")
    total = lambda column, which: F.coalesce(F.sum(F.when(which, F.col(column))), F.lit(0)).cast("bigint")
    removals = counts.select("*", F.inline(edges)).groupBy("part", "state", "filter", "orders").agg(
        total("all", alive & ~fails).alias("kept"),
        total("all", alive & fails).alias("removed"),
        total("all", ~alive & fails).alias("redundant"),
        total("all", F.expr("fails = 1 << filter")).alias("unique_fails"),
        *(total(f"watched {c}", alive & fails).alias(name) for name, c in watched.items()),
    )
    # A part has as many rows here as the lattice has edges.
    shared = F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    steps = [
        ("".join(letters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), f)
        for order in permutations(range(len(letters)))
        for k, f in enumerate(order)
    ]
    listed = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    return removals.withColumn("shapley", shared).join(F.broadcast(listed), ["state", "filter"]).select(
        F.col("part").alias(part_col), "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *watched, "shapley"
    )
