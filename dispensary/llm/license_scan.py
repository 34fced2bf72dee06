"""Finding licence notices in documents by an exact set-similarity join, as Spark expressions only."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.text import ascii_lower

#: Phrases that name a licence when their words stand side by side.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: How notices of well-known licences begin, with the licence's label; "gpl" stands for the whole GNU family.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl", "under the gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("unlicense", "free and unencumbered software released into the public domain"),
]

#: Everything but digits, letters a-z and characters beyond ASCII separates words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.lit([]).cast("array<string>")


def _places(words: Column, phrase: list[str]) -> Column:
    """Where a phrase begins, as word numbers from 0."""
    here = lambda w, i: reduce(Column.__and__, (F.get(words, i + k) == x for k, x in enumerate(phrase[1:], 1)), w == phrase[0])
    return F.filter(F.transform(words, lambda w, i: F.when(here(w, i), i.cast("bigint"))), F.isnotnull)


def _overlap(tokens: Column, others: Column) -> Column:
    return F.size(F.array_intersect(tokens, others))


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str]] | None = None,
    phrases: dict[str, str] | None = None,
    containment: float = 0.9,
) -> DataFrame:
    """Find the licence notices in every whole text.

    A text's words are cut into overlapping blocks, twice as long as the longest template, so that any
    notice lies whole in one.  A template is found where a block has at least the share ``containment`` of
    its different words.  The join of blocks and templates is exact: words are ordered by the number of
    documents that hold them, rarest first, and a pair is compared in full only if the first word it
    shares comes early enough in both for the needed overlap to follow (prefix and positional
    filter), and the block has enough words at all (length filter).  Texts that lack a template's
    words altogether are not cut into blocks.

    Returns a row for each of ``docs``: ``id_col``, ``n_words``, ``places`` (where phrases begin, as word numbers),
    ``base_labels`` (of the phrases), ``labels`` (of phrases and templates; both sorted) and ``score``, the
    largest containment found: 1 with a phrase, 0 without any notice.  A null text has no words.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    wanted = [(label, sorted(set(text.split()))) for label, text in templates]
    needs = [ceil(containment * len(tokens) - 1e-9) for _, tokens in wanted]
    vocabulary = sorted({t for _, tokens in wanted for t in tokens})
    longest = max((len(text.split()) for _, text in templates), default=1)

    line = F.btrim(F.regexp_replace(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), BETWEEN, " "))
    words = F.array_remove(F.split("__line", " ", -1), "")
    padded = F.concat(F.lit(" "), F.col("__line"), F.lit(" "))
    held = [F.contains(padded, F.lit(f" {p} ")) for p in phrases]
    none = F.lit([]).cast("array<bigint>")
    possible = reduce(Column.__or__, (_overlap(F.col("__own"), _words(t)) >= n for (_, t), n in zip(wanted, needs)), F.lit(False))
    counted = (
        docs.select(F.col(id_col).alias("id"), line.alias("__line"))
        .select("id", "__line", words.alias("__words"))
        .select("id", "__words", F.array_intersect(_words(vocabulary), "__words").alias("__own"), F.array(*held).cast("array<boolean>").alias("__held"))
        .select(
            "id",
            F.size("__words").cast("bigint").alias("n_words"),
            F.col("__own").alias("own"),
            F.concat(none, *(
                F.when(F.get("__held", F.lit(k)), _places(F.col("__words"), p.split())).otherwise(none) for k, p in enumerate(phrases)
            )).alias("places"),
            F.array_compact(F.array(F.lit(None).cast("string"), *(
                F.when(F.get("__held", F.lit(k)), label) for k, label in enumerate(phrases.values())
            ))).alias("base"),
            F.when(possible, F.col("__words")).alias("words"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )

    # At most one row a word of the templates.
    spread = {r.word: r.n for r in counted.select(F.explode("own").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    vocabulary.sort(key=lambda w: (spread.get(w, 0), w))
    index = []
    for (label, tokens), need in zip(wanted, needs):
        tokens = sorted(tokens, key=vocabulary.index)
        index += [(t, at, label, tokens, need) for at, t in enumerate(tokens[: len(tokens) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(index, "word string, at int, label string, tokens array<string>, need int")

    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(longest))
    blocks = counted.where("words IS NOT NULL").select("row", "words", F.explode(starts).alias("start"))
    # The intersection keeps the order of its first argument: rarest words first.
    ordered = blocks.select("row", F.array_intersect(_words(vocabulary), F.slice("words", F.col("start"), 2 * longest)).alias("block"))
    shared = ordered.where(F.size("block") >= min(needs, default=1)).select("row", "block", F.posexplode("block").alias("place", "word"))
    rest = F.least(F.size("tokens") - F.col("at"), F.size("block") - F.col("place"))
    found = (
        shared.join(F.broadcast(prefixes), "word")
        .where((F.size("block") >= F.col("need")) & (rest >= F.col("need")))
        .withColumn("overlap", _overlap(F.col("block"), F.col("tokens")))
        .where("overlap >= need")
        .groupBy("row")
        .agg(F.collect_set("label").alias("found"), F.max(F.col("overlap") / F.size("tokens")).alias("closest"))
    )
    base = F.array_sort(F.array_distinct("base"))
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.lit([]).cast("array<string>"))))
    return counted.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        "places",
        base.alias("base_labels"),
        labels.alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("closest", F.lit(0.0))).alias("score"),
    )
