"""Approximate aggregates for cheap monitoring at scale.

All three are single aggregations with mergeable partial states, so Spark
combines them map-side and a hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.calendar import year_month

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; sketches
# hold exact coupon lists for small counts.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 1000


def approx_distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per month of the sale time (unknown customers count)."""
    return sales.groupBy(year_month(F.col("sale_datetime")).alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", HLL_LG_K)).cast("bigint").alias("customers")
    )


def approx_revenue_quantiles_by_product(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: exact line count and approximate median and 90th percentile of line revenue.

    The quantile sketch returns values that occur among the product's lines.
    """
    priced = sales.where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return priced.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "product_id", "lines", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def heavy_customers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding more than ``share`` of all lines, with their line counts.

    Counts come from a hash aggregate whose partial counts are combined on the
    map side, so the result is exact at the cost of one small shuffle of
    per-partition counts; the threshold is a scalar subquery summing those
    counts, so the fact is scanned once.
    """
    counts = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines").alias("n")).scalar()
    return counts.where(F.col("lines") > total * F.lit(float(share)))
