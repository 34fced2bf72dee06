"""The one-pass dashboard refresh equals the individual panels; caller SQL sees the four tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dispensary.plans import dashboard, reports
from dispensary.plans.sql import run_sql
from dispensary.sources.tables import read_star


def _same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_refresh_panels_equal_individual_datasets(spark, odd):
    star = read_star(spark, odd)
    out = tempfile.mkdtemp(prefix="run-")
    written = {r.dataset: r.rows for r in dashboard.refresh(star, out).collect()}
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    assert _same(read("kpi_summary"), dashboard.kpi_summary(star))
    assert _same(read("product_revenue"), dashboard.product_revenue(star))
    assert _same(read("regional_revenue"), dashboard.regional_revenue(star))
    assert _same(read("customer_type_performance"), dashboard.customer_type_performance(star))
    assert _same(read("monthly_revenue"), dashboard.monthly_revenue(star))
    assert _same(read("hourly_revenue"), dashboard.hourly_revenue(star))
    assert _same(read("customer_segments_by_revenue"), dashboard.customer_segments_by_revenue(star))
    assert _same(read("pareto_customers"), reports.pareto_customers(star))
    assert _same(read("cross_sell_pairs"), reports.cross_sell_pairs(star))
    assert _same(read("month_over_month_rounded"), dashboard.month_over_month_rounded(star))
    assert len(written) == 10
    assert written["monthly_revenue"] == dashboard.monthly_revenue(star).count()


def test_caller_sql_over_the_star(spark, sf001):
    star = read_star(spark, sf001)
    got = run_sql(star, "SELECT product_id, SUM(revenue) AS r FROM sales WHERE product_id = :p GROUP BY product_id", {"p": 3})
    want = star.sales.where(F.col("product_id") == 3).groupBy("product_id").agg(F.sum("revenue").alias("r"))
    assert _same(got, want)
    joined = run_sql(star, "SELECT COUNT(*) FROM sales s JOIN customers c USING (customer_id) JOIN regions r USING (region_id)")
    assert joined.first()[0] == star.sales.join(star.customers, "customer_id").join(star.regions, "region_id").count()


def test_caller_sql_leaves_the_sessions_views(spark, odd):
    spark.range(3).createOrReplaceTempView("sales")
    star = read_star(spark, odd)
    cached = star.products.cache()
    try:
        want = star.sales.count()
        counted = run_sql(star, "SELECT COUNT(*) FROM sales")
        assert spark.table("sales").count() == 3 and counted.first()[0] == want
        assert not spark.catalog.tableExists("regions") and cached.storageLevel.useMemory
        with pytest.raises(AnalysisException):
            run_sql(star, "SELECT missing FROM products")
        assert not spark.catalog.tableExists("products") and spark.table("sales").count() == 3
    finally:
        cached.unpersist()
        spark.catalog.dropTempView("sales")


def test_top_products_uses_exact_sums(spark, sf001):
    star = read_star(spark, sf001)
    top = reports.top_products(star, n=3).collect()
    assert len(top) == 3 and top[0].total_revenue >= top[1].total_revenue >= top[2].total_revenue
