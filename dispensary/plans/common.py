"""Building blocks shared by the reports.

The fact is always aggregated before it meets a dimension: a join then sees
one row per customer or product instead of one per sale line, and a hot key
(one customer may hold a large share of all lines) is reduced by Spark's
map-side partial aggregation before any shuffle.  Sale ids hardly repeat, so to
count them lines are dealt out first: a table of all ids that a task reads would outgrow its memory.

Distinct sale counts: rows that share a ``sale_id`` are copies of one sale, so
a sale belongs to exactly one customer and one product, and distinct counts
per customer add up exactly to distinct counts per region or type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all shuffle partitions, so that each task holds a small share."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), *keys)


def distinct_ids(*keys: str) -> Column:
    """Number of distinct sale ids in a group by ``keys``; add up over :func:`dealt_out` rows."""
    copy = F.row_number().over(Window.partitionBy(*keys, "sale_id").orderBy("sale_id"))
    return F.when(F.col("sale_id").isNotNull() & (copy == 1), 1).otherwise(0)


def per_customer(sales: DataFrame) -> DataFrame:
    """customer_id, revenue (sum), sales (distinct sale_id), rows, priced (non-NULL revenues), units."""
    sums = sales.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count("revenue").alias("priced"),
        F.sum("quantity").alias("units"),
    )
    ids = dealt_out(sales.select("customer_id", "sale_id"), "customer_id", "sale_id")
    counts = ids.withColumn("first", distinct_ids("customer_id")).groupBy("customer_id").agg(F.sum("first").alias("sales"))
    # Each side has one row a customer; grouping them also matches a NULL customer.
    both = sums.unionByName(counts, allowMissingColumns=True)
    return both.groupBy("customer_id").agg(*(F.max(c).alias(c) for c in ("revenue", "sales", "rows", "priced", "units")))

