"""Datasets behind the sales dashboard, and the documented category query.

Each function is one panel's data.  :func:`refresh` computes them all: the fact is
reduced once to a summary by product, month and hour and once to a total per customer, which
all panels but the cross-sell pairs then read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.calendar import year_month
from dispensary.functions.numeric import as_double, div_round, duck_div_round, pct_round, round2
from dispensary.model import Star
from dispensary.plans import reports
from dispensary.plans.common import per_customer

R = duck_div_round


def kpi_summary(star: Star) -> DataFrame:
    """One row: total revenue, lines, mean revenue per line (0 without lines), distinct products."""
    agg = star.sales.agg(
        F.sum("revenue").alias("r"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("product_id").alias("active_products"),
    )
    return agg.select(
        as_double(F.col("r")).alias("total_revenue"),
        "total_transactions",
        F.when(F.col("total_transactions") > 0, div_round(F.col("r"), F.col("total_transactions")))
        .otherwise(F.lit(0.0))
        .alias("avg_transaction"),
        "active_products",
    )


KPI_SUMMARY_SQL = f"""
SELECT CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS total_transactions,
       CASE WHEN COUNT(*) > 0 THEN {R('SUM(revenue)', 'COUNT(*)')} ELSE 0.0 END AS avg_transaction,
       COUNT(DISTINCT product_id) AS active_products
FROM sales_fact
"""


def product_revenue(star: Star, n: int = 8) -> DataFrame:
    """Revenue per product name (namesakes merge), the ``n`` best, ties by name."""
    per = star.sales.groupBy("product_id").agg(F.sum("revenue").alias("r"))
    return (
        per.join(star.products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("r").alias("r"))
        .orderBy(F.col("r").desc_nulls_last(), "product_name")
        .limit(n)
        .select("product_name", as_double(F.col("r")).alias("revenue"))
    )


PRODUCT_REVENUE_SQL = """
SELECT p.product_name, CAST(SUM(s.revenue) AS DOUBLE) AS revenue
FROM sales_fact s JOIN products p ON s.product_id = p.product_id
GROUP BY p.product_name ORDER BY SUM(s.revenue) DESC NULLS LAST, p.product_name COLLATE "C" LIMIT 8
"""


def regional_revenue(star: Star) -> DataFrame:
    """Revenue per region through the buying customer."""
    per = star.sales.groupBy("customer_id").agg(F.sum("revenue").alias("r"))
    return (
        per.join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(star.regions.select("region_id", "region_name"), "region_id")
        .groupBy("region_name")
        .agg(F.sum("r").alias("r"))
        .select("region_name", as_double(F.col("r")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "region_name")
    )


REGIONAL_REVENUE_SQL = """
SELECT r.region_name, CAST(SUM(s.revenue) AS DOUBLE) AS revenue
FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
GROUP BY r.region_name ORDER BY revenue DESC
"""


def customer_type_performance(star: Star) -> DataFrame:
    """Distinct sales and rounded revenue per customer type as stored."""
    return (
        per_customer(star.sales)
        .join(star.customers.select("customer_id", "customer_type"), "customer_id")
        .groupBy("customer_type")
        .agg(F.sum("sales").cast("bigint").alias("transactions"), F.sum("revenue").alias("r"))
        .select("customer_type", "transactions", round2(F.col("r")).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "customer_type")
    )


CUSTOMER_TYPE_PERFORMANCE_SQL = """
SELECT c.customer_type, COUNT(DISTINCT s.sale_id) AS transactions, CAST(ROUND(SUM(s.revenue), 2) AS DOUBLE) AS revenue
FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id GROUP BY 1 ORDER BY revenue DESC
"""


def monthly_revenue(star: Star) -> DataFrame:
    """Revenue per calendar month of the sale time, over all history."""
    return (
        star.sales.groupBy(year_month(F.col("sale_datetime")).alias("month"))
        .agg(F.sum("revenue").alias("r"))
        .select("month", as_double(F.col("r")).alias("revenue"))
        .orderBy("month")
    )


MONTHLY_REVENUE_SQL = """
SELECT strftime(sale_datetime, '%Y-%m') AS month, CAST(SUM(revenue) AS DOUBLE) AS revenue
FROM sales_fact GROUP BY 1 ORDER BY 1
"""


def hourly_revenue(star: Star) -> DataFrame:
    """Revenue per stored hour value."""
    return (
        star.sales.groupBy("hour")
        .agg(F.sum("revenue").alias("r"))
        .select("hour", as_double(F.col("r")).alias("revenue"))
        .orderBy("hour")
    )


HOURLY_REVENUE_SQL = """
SELECT hour, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM sales_fact GROUP BY hour ORDER BY hour
"""


def customer_segments_by_revenue(star: Star, vip=50000, high=20000, mid=5000) -> DataFrame:
    """The dashboard's segments: revenue alone decides, with no frequency test for VIP."""
    return reports.customer_segments(star, vip=vip, vip_frequency=None, high=high, mid=mid)


def month_over_month_rounded(star: Star) -> DataFrame:
    """The dashboard's month-over-month table, every amount rounded from unrounded sums."""
    return _rounded_growth(reports._monthly(star.sales))


def _rounded_growth(monthly: DataFrame) -> DataFrame:
    m = reports._with_previous(monthly)
    return m.select(
        "month",
        round2(F.col("r")).alias("revenue"),
        round2(F.col("p")).alias("prev_month"),
        pct_round(F.col("r") - F.col("p"), F.col("p")).alias("growth_pct"),
    ).orderBy("month")


MONTH_OVER_MONTH_ROUNDED_SQL = f"""
WITH m AS (SELECT strftime(sale_datetime, '%Y-%m') AS month, SUM(revenue) AS r FROM sales_fact GROUP BY 1),
l AS (SELECT month, r, LAG(r) OVER (ORDER BY month) AS p FROM m)
SELECT month, CAST(ROUND(r, 2) AS DOUBLE) AS revenue, CAST(ROUND(p, 2) AS DOUBLE) AS prev_month,
       {R('100 * (r - p)', 'p')} AS growth_pct
FROM l ORDER BY month
"""


def category_revenue_by_region(star: Star, category: str = "Pain Relief") -> DataFrame:
    """Revenue per region for one category, matched exactly (case and blanks matter)."""
    wanted = star.products.where(F.col("category") == F.lit(category)).select("product_id")
    per = star.sales.join(wanted, "product_id", "left_semi").groupBy("customer_id").agg(F.sum("revenue").alias("r"))
    return (
        per.join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(star.regions.select("region_id", "region_name"), "region_id")
        .groupBy("region_name")
        .agg(F.sum("r").alias("r"))
        .select("region_name", as_double(F.col("r")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), "region_name")
    )


CATEGORY_REVENUE_BY_REGION_SQL = """
SELECT r.region_name, CAST(SUM(s.revenue) AS DOUBLE) AS total_revenue
FROM sales_fact s JOIN products p ON s.product_id = p.product_id
JOIN customers c ON s.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
WHERE p.category = 'Pain Relief' GROUP BY 1 ORDER BY 2 DESC
"""


def regional_revenue_exact(star: Star) -> DataFrame:
    """region_name and its exact decimal revenue ``r`` (the regional chart before rounding)."""
    per = star.sales.groupBy("customer_id").agg(F.sum("revenue").alias("r"))
    return (
        per.join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(star.regions.select("region_id", "region_name"), "region_id")
        .groupBy("region_name")
        .agg(F.sum("r").alias("r"))
    )


def dashboard_base(sales: DataFrame) -> DataFrame:
    """The fact reduced to one row per product, month and stored hour, however many sales there are."""
    return sales.groupBy("product_id", year_month(F.col("sale_datetime")).alias("month"), "hour").agg(
        F.sum("revenue").alias("r"), F.count(F.lit(1)).alias("rows")
    )


def refresh(star: Star, out_dir: str) -> DataFrame:
    """Recompute the ten datasets of the dashboard.

    Nine of them come from two small tables kept for the run: :func:`dashboard_base`
    and the totals of each customer.  Cross-sell pairs need the single sales and run as their own
    report.  Each is written as its own Parquet table under ``out_dir``.  Returns one row per
    panel with the rows written.
    """
    base = dashboard_base(star.sales).persist()
    by_customer = star.sales.groupBy("customer_id").agg(F.sum("revenue").alias("r"), F.count_distinct("sale_id").alias("sales")).persist()
    try:
        c = star.customers.select("customer_id", "customer_type", "region_id", "customer_name")
        with_customer = by_customer.join(c, "customer_id")
        panels = {
            "kpi_summary": base.agg(
                F.sum("r").cast("double").alias("total_revenue"),
                F.sum("rows").alias("total_transactions"),
                F.when(F.sum("rows") > 0, div_round(F.sum("r"), F.sum("rows"))).otherwise(F.lit(0.0)).alias("avg_transaction"),
                F.count_distinct("product_id").alias("active_products"),
            ),
            "product_revenue": base.groupBy("product_id")
            .agg(F.sum("r").alias("r"))
            .join(star.products.select("product_id", "product_name"), "product_id")
            .groupBy("product_name")
            .agg(F.sum("r").cast("double").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), "product_name")
            .limit(8),
            "regional_revenue": with_customer.join(star.regions.select("region_id", "region_name"), "region_id")
            .groupBy("region_name")
            .agg(F.sum("r").cast("double").alias("revenue")),
            "customer_type_performance": with_customer.groupBy("customer_type").agg(
                F.sum("sales").cast("bigint").alias("transactions"), round2(F.sum("r")).alias("revenue")
            ),
            "monthly_revenue": base.groupBy("month").agg(F.sum("r").cast("double").alias("revenue")),
            "hourly_revenue": base.groupBy("hour").agg(F.sum("r").cast("double").alias("revenue")),
            "customer_segments_by_revenue": with_customer.select(
                "customer_id",
                "customer_name",
                "customer_type",
                F.col("sales").cast("bigint").alias("frequency"),
                round2(F.col("r")).alias("monetary"),
                reports._segment(F.col("r"), F.col("sales"), 50000, None, 20000, 5000).alias("segment"),
            ),
            "pareto_customers": reports.pareto_customers(star, by_customer=by_customer),
            "cross_sell_pairs": reports.cross_sell_pairs(star),
            "month_over_month_rounded": _rounded_growth(base.groupBy("month").agg(F.sum("r").alias("r"))),
        }
        counts = []
        for name, df in panels.items():
            df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
            counts.append((name, star.sales.sparkSession.read.parquet(f"{out_dir.rstrip('/')}/{name}").count()))
    finally:
        base.unpersist()
        by_customer.unpersist()
    return star.sales.sparkSession.createDataFrame(counts, "dataset string, rows bigint")
