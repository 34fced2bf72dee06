"""Distributed consecutive numbering and running totals.

A global ``row_number()`` or running ``sum()`` without a partition moves every
row to one task.  These helpers keep the work spread out:

1. range-partition the rows on the full ordering key (Spark samples the key,
   so partitions are balanced even when one leading value is very frequent);
2. work inside each range partition (a local index or a local running sum);
3. total each partition -- a table with one row per partition -- turn those
   totals into offsets with a window over that small table, and broadcast the
   offsets back.

The offsets table has exactly as many rows as there are range partitions, so
its broadcast size is bounded by the partition count, not by the data.

The local values and the partition totals are two branches over the range
exchange, and they must see the same partition boundaries.  Spark draws range
boundaries from a sample seeded per exchange, so two plannings of the
exchange can disagree; the range-partitioned rows, tagged with their
partition, are therefore written once as a Parquet table in the shared
checkpoint folder, and both branches read that one copy.  The written table
also cuts the lineage, so a lost executor re-reads it instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, n: int, keys: list[Column]) -> DataFrame:
    """Range-partition on ``keys``."""
    return df.repartitionByRange(n, *keys)


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    One job computes and writes the rows; every later branch reads the same
    copy, and the lineage is cut there, so a lost executor re-reads files
    instead of re-sampling range boundaries.
    """
    from dispensary.session import intermediate_folder

    spark = df.sparkSession
    path = intermediate_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def consecutive_ids(
    df: DataFrame,
    order: list,
    out: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... with no gaps, following ``order``.

    ``order`` holds column names or sort expressions (``F.col(c).desc()``...);
    ascending names sort NULLs first.  Rows equal in every ordering column get
    consecutive ids in an unspecified order among themselves.
    """
    n = _partitions(df, partitions)
    keys = _sort_cols(order)
    ranged = (
        _ranged(df, n, keys)
        .sortWithinPartitions(*keys)
        .withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mid"), LOCAL_BITS))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
    )
    ranged = staged(ranged)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    )
    # One row per range partition: bounded by the partition count.
    joined = ranged.join(F.broadcast(offsets), "__part")
    return joined.withColumn(
        out, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__local") + F.lit(start)).cast("bigint")
    ).drop("__mid", "__part", "__local", "__off")


def running_sum(
    df: DataFrame,
    key: str,
    value: str,
    out: str = "running",
    descending: bool = False,
    partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows whose ``key`` comes at or before this row's.

    ``key`` must be unique in ``df`` (pre-aggregate ties first); the order is
    ascending, or descending when asked, with NULL keys excluded by the caller.
    With ``total_out``, also add the sum over all rows.
    """
    n = _partitions(df, partitions)
    k = F.col(key).desc() if descending else F.col(key).asc()
    ranged = staged(_ranged(df, n, [k]).withColumn("__part", F.spark_partition_id()))
    within = Window.partitionBy("__part").orderBy(k).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__local", F.sum(value).over(within))
    totals = ranged.groupBy("__part").agg(F.sum(value).alias("__t"))
    offsets = totals.select(
        "__part",
        F.sum("__t").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__off"),
        F.sum("__t").over(Window.partitionBy()).alias("__all"),
    )
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "__part")
    result = joined.withColumn(out, F.col("__local") + F.coalesce(F.col("__off"), F.lit(0)))
    if total_out:
        result = result.withColumn(total_out, F.col("__all"))
    return result.drop("__part", "__local", "__off", "__all")


def number_file_lines(df: DataFrame, out: str = "line_no") -> DataFrame:
    """Add ``out`` = 1, 2, ... to the rows of each text file, in file order.

    ``df`` must read files directly.  Spark cuts a large file into splits and reads each in order, so a
    row's number is its place in the split plus the rows of the splits before it.  Those are counted
    first, one row a split; a file of any size is numbered where it is read, without sorting it.
    """
    tagged = df.withColumns(
        {"__file": F.col("_metadata.file_path"), "__split": F.col("_metadata.file_block_start"), "__at": F.monotonically_increasing_id()}
    )
    before = Window.partitionBy("__file").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    splits = tagged.groupBy("__file", "__split").agg(F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first"))
    offsets = splits.select("__file", "__split", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    numbered = tagged.join(offsets, ["__file", "__split"]).withColumn(out, F.col("__at") + F.col("__shift"))
    return numbered.drop("__file", "__split", "__at", "__shift")


def running_max_before(
    df: DataFrame, key: str, value: str, out: str = "before", partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows whose ``key`` is strictly smaller (NULL for the first).

    ``key`` is a whole number and may repeat; rows that share it do not see each other.  Same
    scheme as :func:`running_sum`: a running max inside each range partition plus the max of all
    earlier partitions.  Equal keys always share a partition.
    """
    n = _partitions(df, partitions)
    ranged = staged(_ranged(df, n, [F.col(key).asc()]).withColumn("__part", F.spark_partition_id()))
    within = Window.partitionBy("__part").orderBy(F.col(key).asc()).rangeBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value).over(within))
    tops = ranged.groupBy("__part").agg(F.max(value).alias("__t"))
    offsets = tops.select(
        "__part", F.max("__t").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__off")
    )
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "__part")
    return joined.withColumn(out, F.greatest(F.col("__local"), F.col("__off"))).drop("__part", "__local", "__off")


def carry_forward(
    df: DataFrame,
    order: list,
    group: str,
    values: list[str],
    id_out: str = "__pos",
    partitions: int | None = None,
) -> DataFrame:
    """For each row, the latest non-NULL value of each column in ``values`` among rows of its ``group`` up to it.

    Rows are ordered by ``order``, whose first column must be ``group``.  This
    is an as-of lookup done as a running maximum over one global order, so a
    group holding a large share of all rows is still spread over many range
    partitions instead of being sorted in one task.  Adds ``id_out``, the
    row's position in the order (increasing, not gapless), and replaces each
    value column by its carried-forward value.
    """
    n = _partitions(df, partitions)
    keys = _sort_cols(order)
    ranged = staged(
        _ranged(df, n, keys)
        .sortWithinPartitions(*keys)
        .withColumn(id_out, F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col(id_out), LOCAL_BITS))
    )
    tags = {v: F.when(F.col(v).isNotNull(), F.struct(F.col(id_out).alias("p"), F.col(group).alias("g"), F.col(v).alias("v"))) for v in values}
    upto = Window.partitionBy("__part").orderBy(id_out).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.max(t).over(upto).alias(f"__l_{v}") for v, t in tags.items()])
    last = ranged.groupBy("__part").agg(*[F.max(t).alias(f"__t_{v}") for v, t in tags.items()])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = last.select("__part", *[F.max(f"__t_{v}").over(before).alias(f"__o_{v}") for v in values])
    # One row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "__part")
    out = joined
    for v in values:
        latest = F.coalesce(F.col(f"__l_{v}"), F.col(f"__o_{v}"))
        out = out.withColumn(v, F.when(latest["g"].eqNullSafe(F.col(group)), latest["v"]))
    return out.drop("__part", *[f"__l_{v}" for v in values], *[f"__o_{v}" for v in values])
