"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts for a running total; larger groups are split.
ROWS_PER_BUCKET = 10_000


def running_total(df: DataFrame, group: str, value: Column, order: Column, out: str, rows: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    ``order`` is a hash of the row.  Groups are dealt into buckets by that hash, so a
    group holding a third of all rows is spread over many tasks; each bucket adds its
    own running sum to the total of the buckets before it.  ``rows`` is the number of
    rows of ``df``.  ``group`` must not be null.  Equal rows may come in any order.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    df = df.withColumns({"__order": order, "__value": value.cast("bigint")}).withColumn(
        "__bucket", F.pmod("__order", F.lit(buckets))
    )
    before = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "__bucket")
        .agg(F.sum("__value").alias("__sum"))
        .select(group, "__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    )
    earlier = Window.partitionBy(group, "__bucket").orderBy("__order").rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("__within", F.coalesce(F.sum("__value").over(earlier), F.lit(0)))
        .join(offsets, [group, "__bucket"])
        .withColumn(out, F.col("__offset") + F.col("__within"))
        .drop("__order", "__value", "__bucket", "__within", "__offset")
    )
