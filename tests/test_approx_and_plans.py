"""Error bounds of the approximate aggregates, and the shape of the physical plans."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from dispensary import jobs
from dispensary.functions.calendar import year_month
from dispensary.operators import approx
from dispensary.plans import reports
from dispensary.sources.tables import read_star


def test_distinct_customers_within_bounds(spark, sf001):
    sales = read_star(spark, sf001).sales
    exact = sales.groupBy(year_month(F.col("sale_datetime")).alias("month")).agg(F.count_distinct("customer_id").alias("n"))
    got = approx.approx_distinct_customers_by_month(sales).join(exact, "month").collect()
    assert got
    for r in got:
        if r.n <= 100:
            assert r.customers == r.n
        else:
            assert abs(r.customers - r.n) <= 0.05 * r.n


def test_distinct_estimate_is_exact_for_small_counts(spark):
    rows = [(f"2024-{1 + k % 12:02d}", i) for k in range(1, 101) for i in range(k)]
    df = spark.createDataFrame(rows, "m string, customer_id bigint").withColumn(
        "sale_datetime", F.to_timestamp_ntz(F.concat("m", F.lit("-01 00:00:00")))
    )
    exact = {r[0]: r[1] for r in df.groupBy(year_month(F.col("sale_datetime"))).agg(F.count_distinct("customer_id")).collect()}
    got = {r.month: r.customers for r in approx.approx_distinct_customers_by_month(df).collect()}
    assert got == exact


def test_quantiles_within_rank_error(spark, sf001):
    sales = read_star(spark, sf001).sales.where(F.col("revenue").isNotNull())
    got = {r.product_id: r for r in approx.approx_revenue_quantiles_by_product(sales).collect()}
    ranked = sales.select(
        "product_id",
        F.col("revenue").cast("double").alias("v"),
        F.row_number().over(Window.partitionBy("product_id").orderBy("revenue")).alias("pos"),
    )
    spans = {
        (r.product_id, r.v): (r.lo, r.hi)
        for r in ranked.groupBy("product_id", "v").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi")).collect()
    }
    for pid, r in got.items():
        slack = max(1, math.floor(0.01 * r.lines))
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            lo, hi = spans[(pid, value)]
            target = math.ceil(q * r.lines)
            assert lo - slack <= target <= hi + slack


def test_heavy_customers_bounds(spark, sf001):
    sales = read_star(spark, sf001).sales
    n = sales.count()
    exact = {r.customer_id: r[1] for r in sales.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.lines for r in approx.heavy_customers(sales, 0.01).collect()}
    assert {c for c, k in exact.items() if k > 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.trailing_monthly_revenue(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_datetime), GreaterThanOrEqual(sale_datetime" in plan
    plan = _plan(jobs.declining_products(spark, sf001))
    assert "GreaterThanOrEqual(sale_datetime" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.hourly_pattern(read_star(spark, sf001)))
    assert "ReadSchema: struct<revenue:decimal(18,2),hour:int>" in plan


def test_no_python_or_cartesian_operators(spark, sf001):
    for name in ["top_products", "cross_sell_pairs", "pareto_customers", "regional_contribution", "pair_basket_share", "build_star"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)

