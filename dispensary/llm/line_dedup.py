"""Removing lines that many documents share: menus, licences, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import BLANKS, ascii_lower


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at positions outside ``dropped`` (sorted), copied gap by gap in linear time."""

    def gap(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(dropped, i - 1) + 1)
        end = F.when(i == F.size(dropped), F.size(lines)).otherwise(F.get(dropped, i))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), gap))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the largest id.

    Lines are compared without surrounding ASCII white space and without regard to the case
    of A-Z; lines shorter than ``min_chars`` code points after that always stay.  Line keys
    travel as two 64-bit hashes, never as text, and each document's text is shuffled once.

    Returns the documents with ``text_col`` rewritten, and the columns ``n_lines`` (before
    dropping) and ``n_dropped``, which replace columns of those names.  A null or empty text
    is one empty line.  A document without an id never counts as a holder of a line and loses
    shared lines.  Repeated rows count once and are treated alike.  No rows give no rows.
    """
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    keyed = (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(_lines(text_col)).alias("pos", "line"))
        .select("id", "version", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Joined by a struct, the shared lines are exchanged once more, and Spark can split a line
    # that a large share of all documents has.
    shared = (
        keyed.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select(F.struct("h1", "h2").alias("line"), "keeper")
    )
    dropped = (
        keyed.join(shared, F.struct("h1", "h2") == F.col("line"))
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
        .agg(F.array_sort(F.collect_set("pos")).alias("__dropped"))
    )
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__version"))
    lines = _lines(text_col)
    kept = F.array_join(_without(lines, F.col("__dropped")), "\n")
    return (
        docs.join(dropped, same, "left")
        .withColumns(
            {
                "n_lines": F.size(lines).cast("bigint"),
                "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("bigint"),
                text_col: F.when(F.col("__dropped").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(kept),
            }
        )
        .drop("__id", "__version", "__dropped")
    )
