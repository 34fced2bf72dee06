"""Distributed numbering, running totals and carry-forward equal their single-window forms."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

from pyspark.sql import Window
from pyspark.sql import functions as F

from dispensary.operators.numbering import carry_forward, consecutive_ids, running_max_before, running_sum
from dispensary.session import temporary_tables


def _rows(n: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows.
        g = 1 if rnd.random() < 0.33 else rnd.randint(2, 40)
        rows.append((g, rnd.randint(0, 50), i, rnd.choice([None, rnd.randint(1, 9)]), rnd.choice([None, "x", "y"])))
    return rows


def test_consecutive_ids_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "g int, t int, k int, a int, b string")
    got = consecutive_ids(df, ["g", "t", "k"], out="id", start=5, partitions=7)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("g", "t", "k")) + 4)
    assert got.select("k", "id").exceptAll(want.select("k", "id")).count() == 0


def test_running_sum_and_max_match_windows(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(1, 2001)], "k int, v int")
    s = running_sum(df, "k", "v", out="run", descending=True, partitions=6, total_out="all")
    want = df.withColumn("run", F.sum("v").over(Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)))
    assert s.select("k", "run").exceptAll(want.select("k", "run")).count() == 0
    assert {r[0] for r in s.select("all").distinct().collect()} == {df.agg(F.sum("v")).first()[0]}
    m = running_max_before(df, "k", "v", out="before", partitions=6)
    want = df.withColumn("before", F.max("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)))
    assert m.select("k", "before").exceptAll(want.select("k", "before")).count() == 0


def test_carry_forward_matches_last_non_null_per_group(spark):
    df = spark.createDataFrame(_rows(), "g int, t int, k int, a int, b string")
    got = carry_forward(df, ["g", "t", "k"], "g", ["a", "b"], partitions=5)
    w = Window.partitionBy("g").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", F.last("a", ignorenulls=True).over(w).alias("a"), F.last("b", ignorenulls=True).over(w).alias("b"))
    assert got.select("k", "a", "b").exceptAll(want).count() == 0
    assert want.exceptAll(got.select("k", "a", "b")).count() == 0


def test_intermediate_tables_are_removed_after_the_run(spark):
    with temporary_tables(spark):
        numbered = consecutive_ids(spark.range(20), ["id"])
        files = numbered.inputFiles()
        assert numbered.count() == 20 and all(os.path.exists(urlparse(f).path) for f in files)
    assert files and not any(os.path.exists(urlparse(f).path) for f in files)
