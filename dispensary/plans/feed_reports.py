"""Reports computed straight from the raw feed, without loading the warehouse first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.numeric import as_double, div_round, duck_div_round
from dispensary.operators.transform import feed_sale_lines


def feed_top_products(feed: DataFrame, products: DataFrame, n: int = 10, day_first: bool = False) -> DataFrame:
    """Build sale lines from the feed and report the ``n`` products with the most revenue.

    No customers or ids are needed, so the lines go straight from the feed
    into a per-product aggregate.
    """
    lines = feed_sale_lines(feed, products, day_first)
    per = lines.groupBy("product_id").agg(
        F.sum("revenue").alias("t"), F.sum("quantity").alias("u"), F.count(F.lit(1)).alias("lines")
    )
    return (
        per.join(products.select("product_id", "product_name", "category"), "product_id")
        .orderBy(F.col("t").desc_nulls_last(), "product_id")
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "category",
            as_double(F.col("t")).alias("total_revenue"),
            as_double(F.col("u")).alias("units_sold"),
            div_round(F.col("t"), F.col("lines")).alias("avg_transaction_value"),
        )
    )


def duck_feed_lines_sql(day_first: bool = False) -> str:
    """DuckDB statement of the feed's priced sale lines (first copy of each line, positive cells)."""
    from dispensary.functions.timeparse import duck_parse_datetime
    from dispensary.operators.transform import _duck_cell
    from dispensary.sources.feed import FEED_CODES

    cells = " UNION ALL ".join(
        f"SELECT feed_file, line_no, arrived_at, ts, '{c.upper()}' AS product_code, {_duck_cell(c)} AS quantity FROM p"
        for c in FEED_CODES
    )
    return f"""
f AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY feed_file, line_no ORDER BY arrived_at) AS rn
                     FROM hourly_feed) WHERE rn = 1),
p AS (SELECT *, {duck_parse_datetime('datum', day_first)} AS ts FROM f),
u AS ({cells}),
lines AS (SELECT u.*, pr.product_id, pr.unit_price,
                 CAST(round_even(u.quantity * pr.unit_price, 2) AS DECIMAL(18,2)) AS revenue
          FROM u JOIN products pr ON pr.product_code = u.product_code WHERE u.ts IS NOT NULL AND u.quantity > 0)
"""


FEED_TO_TOP_PRODUCTS_SQL = f"""
WITH {duck_feed_lines_sql()},
a AS (SELECT product_id, SUM(revenue) AS t, SUM(quantity) AS u, COUNT(*) AS n FROM lines GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, CAST(t AS DOUBLE) AS total_revenue, CAST(u AS DOUBLE) AS units_sold,
       {duck_div_round('t', 'n')} AS avg_transaction_value
FROM a JOIN products p ON a.product_id = p.product_id ORDER BY t DESC, a.product_id LIMIT 10
"""
STREAM_KPI_SUMMARY_SQL = f"""
WITH {duck_feed_lines_sql()}
SELECT CAST(SUM(revenue) AS DOUBLE) AS total_revenue, COUNT(*) AS total_transactions,
       CASE WHEN COUNT(*) > 0 THEN {duck_div_round('SUM(revenue)', 'COUNT(*)')} ELSE 0.0 END AS avg_transaction,
       COUNT(DISTINCT product_code) AS active_products
FROM lines
"""
STREAM_HOURLY_REVENUE_SQL = f"""
WITH {duck_feed_lines_sql()}
SELECT date_trunc('hour', ts) AS hour_start, product_code, CAST(SUM(quantity) AS DECIMAL(38,9)) AS units,
       CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS lines
FROM lines WHERE arrived_at <= date_trunc('hour', ts) + INTERVAL 45 DAY GROUP BY 1, 2
"""
STREAM_CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, COUNT(*) AS lines, CAST(SUM(revenue) AS DOUBLE) AS revenue, MAX(sale_datetime) AS last_sale
FROM sales_fact GROUP BY customer_id
"""
STREAM_MONTHLY_REVENUE_SQL = """
WITH b AS (SELECT *, MAX(sale_datetime) OVER (ORDER BY sale_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM sales_fact),
j AS (SELECT *, latest IS NOT NULL AND sale_datetime < latest - INTERVAL 30 DAY AS dropped FROM b)
SELECT strftime(sale_datetime, '%Y-%m') AS month, CAST(SUM(revenue) FILTER (WHERE NOT dropped) AS DOUBLE) AS revenue,
       COUNT(*) FILTER (WHERE NOT dropped) AS lines, COUNT(*) FILTER (WHERE dropped) AS dropped
FROM j GROUP BY 1 HAVING COUNT(*) FILTER (WHERE NOT dropped) > 0
"""
