"""The fifteen business reports over the warehouse star.

Each report is a pure function of a :class:`~dispensary.model.Star` and its
parameters and returns a lazy DataFrame.  Amounts are summed as decimals and
returned as doubles; values marked "rounded" are rounded half away from zero
to two places with :func:`~dispensary.functions.numeric.div_round`, which is
exact.  Each report's DuckDB statement (a constant named after what it
computes) states the same result over tables named ``sales_fact``,
``products``, ``customers`` and ``regions``; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.calendar import midnight, weekday_order, year_month, year_text
from dispensary.functions.numeric import as_double, dec, div_round, duck_div_round, pct_round, round2
from dispensary.model import Star
from dispensary.operators.numbering import running_sum
from dispensary.plans.common import per_customer

R = duck_div_round


def _per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        F.sum("revenue").alias("total"),
        F.sum("quantity").alias("units"),
        F.count("revenue").alias("priced"),
    )


# ---------------------------------------------------------------- top products
def top_products(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with units and mean line revenue.

    Grouped by product id, so namesakes stay separate rows; ties go to the
    lower id and a NULL total sorts last.  Lines of unknown products drop out.
    """
    agg = _per_product(star.sales).join(
        star.products.select("product_id", "product_name", "category"), "product_id"
    )
    return (
        agg.orderBy(F.col("total").desc_nulls_last(), F.col("product_id").asc())
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "category",
            as_double(F.col("total")).alias("total_revenue"),
            as_double(F.col("units")).alias("units_sold"),
            div_round(F.col("total"), F.col("priced")).alias("avg_transaction_value"),
        )
    )


TOP_PRODUCTS_SQL = f"""
WITH a AS (SELECT product_id, SUM(revenue) AS t, SUM(quantity) AS u, COUNT(revenue) AS c
           FROM sales_fact GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, CAST(t AS DOUBLE) AS total_revenue,
       CAST(u AS DOUBLE) AS units_sold, {R('t', 'c')} AS avg_transaction_value
FROM a JOIN products p ON a.product_id = p.product_id
ORDER BY t DESC NULLS LAST, a.product_id LIMIT 10
"""


# ------------------------------------------------------ trailing monthly revenue
def trailing_monthly_revenue(star: Star, as_of: str | dt.date | None = None, months: int = 12) -> DataFrame:
    """Monthly revenue, distinct sales and mean line revenue from ``as_of`` minus ``months`` onward.

    The lower bound is midnight of the shifted date (a day past the month's end
    becomes its last day); there is no upper bound, so the first month may be
    partial.  ``as_of`` defaults to today.
    """
    as_of = as_of or dt.date.today()
    start = F.add_months(F.lit(str(as_of)).cast("date"), -months)
    kept = star.sales.where(F.col("sale_datetime") >= midnight(start))
    return (
        kept.groupBy(year_month(F.col("sale_datetime")).alias("month"))
        .agg(
            F.sum("revenue").alias("r"),
            F.count_distinct("sale_id").alias("transactions"),
            F.count("revenue").alias("priced"),
        )
        .select(
            "month",
            as_double(F.col("r")).alias("monthly_revenue"),
            "transactions",
            div_round(F.col("r"), F.col("priced")).alias("avg_transaction"),
        )
        .orderBy("month")
    )


TRAILING_MONTHLY_REVENUE_SQL = f"""
SELECT strftime(sale_datetime, '%Y-%m') AS month, CAST(SUM(revenue) AS DOUBLE) AS monthly_revenue,
       COUNT(DISTINCT sale_id) AS transactions, {R('SUM(revenue)', 'COUNT(revenue)')} AS avg_transaction
FROM sales_fact
WHERE sale_datetime >= CAST(DATE '2024-07-01' - INTERVAL 12 MONTH AS TIMESTAMP)
GROUP BY 1 ORDER BY 1
"""


# ------------------------------------------------------- regional contribution
def regional_contribution(star: Star) -> DataFrame:
    """Revenue and distinct sales per region, and the share of all sales revenue.

    A sale reaches a region only through its customer.  The share's
    denominator is every stored line, including those that find no region, so
    shares may add up to less than 100.
    """
    cust = per_customer(star.sales)
    regions = star.regions.select("region_id", "region_name", "zone")
    tagged = cust.join(star.customers.select("customer_id", "region_id"), "customer_id", "left").join(
        regions, "region_id", "left"
    )
    by_region = tagged.groupBy("region_id", "region_name", "zone").agg(
        F.sum("revenue").alias("r"), F.sum("sales").alias("transactions")
    )
    # One row per region plus one for unmatched sales: a small table.
    total = F.sum("r").over(Window.partitionBy())
    return (
        by_region.withColumn("grand", total)
        .where(F.col("region_name").isNotNull())
        .select(
            "region_name",
            "zone",
            as_double(F.col("r")).alias("region_revenue"),
            F.col("transactions").cast("bigint").alias("transactions"),
            pct_round(F.col("r"), F.col("grand")).alias("pct_of_total"),
        )
        .orderBy(F.col("region_revenue").desc_nulls_last(), "region_name")
    )


REGIONAL_CONTRIBUTION_SQL = f"""
WITH g AS (SELECT SUM(revenue) AS total FROM sales_fact),
a AS (SELECT r.region_name, r.zone, SUM(s.revenue) AS rv, COUNT(DISTINCT s.sale_id) AS tx
      FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id
      JOIN regions r ON c.region_id = r.region_id GROUP BY r.region_id, r.region_name, r.zone)
SELECT region_name, zone, CAST(rv AS DOUBLE) AS region_revenue, tx AS transactions,
       {R('100 * rv', 'total')} AS pct_of_total
FROM a, g ORDER BY rv DESC
"""


# ------------------------------------------------ order value by customer type
def order_value_by_customer_type(star: Star) -> DataFrame:
    """Distinct sales, mean line revenue, revenue and units per customer type as stored."""
    by_type = (
        per_customer(star.sales)
        .join(star.customers.select("customer_id", "customer_type"), "customer_id")
        .groupBy("customer_type")
        .agg(
            F.sum("sales").alias("total_orders"),
            F.sum("revenue").alias("r"),
            F.sum("priced").alias("priced"),
            F.sum("units").alias("u"),
        )
    )
    return by_type.select(
        "customer_type",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        div_round(F.col("r"), F.col("priced")).alias("avg_order_value"),
        round2(F.col("r")).alias("total_revenue"),
        round2(F.col("u")).alias("total_units"),
    ).orderBy(F.col("avg_order_value").desc_nulls_last(), "customer_type")


ORDER_VALUE_BY_CUSTOMER_TYPE_SQL = f"""
SELECT c.customer_type, COUNT(DISTINCT s.sale_id) AS total_orders,
       {R('SUM(s.revenue)', 'COUNT(s.revenue)')} AS avg_order_value,
       CAST(ROUND(SUM(s.revenue), 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(SUM(s.quantity), 2) AS DOUBLE) AS total_units
FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_type ORDER BY avg_order_value DESC
"""


# ------------------------------------------------- quarterly product activity
def quarterly_product_activity(star: Star) -> DataFrame:
    """Distinct products sold (unknown ids included) and revenue per calendar quarter."""
    ts = F.col("sale_datetime")
    return (
        star.sales.groupBy(
            year_text(ts).alias("year"), F.concat(F.lit("Q"), F.quarter(ts).cast("string")).alias("quarter")
        )
        .agg(F.count_distinct("product_id").alias("unique_products"), F.sum("revenue").alias("r"))
        .select("year", "quarter", "unique_products", as_double(F.col("r")).alias("quarter_revenue"))
        .orderBy("year", "quarter")
    )


QUARTERLY_PRODUCT_ACTIVITY_SQL = """
SELECT strftime(sale_datetime, '%Y') AS year, 'Q' || CAST(quarter(sale_datetime) AS VARCHAR) AS quarter,
       COUNT(DISTINCT product_id) AS unique_products, CAST(SUM(revenue) AS DOUBLE) AS quarter_revenue
FROM sales_fact GROUP BY 1, 2 ORDER BY 1, 2
"""


# ----------------------------------------------------- month over month growth
def _monthly(sales: DataFrame) -> DataFrame:
    return sales.groupBy(year_month(F.col("sale_datetime")).alias("month")).agg(F.sum("revenue").alias("r"))


def _with_previous(monthly: DataFrame) -> DataFrame:
    # One row per month with sales: the calendar bounds this window's size.
    w = Window.orderBy("month")
    return monthly.withColumn("p", F.lag("r").over(w))


def month_over_month_growth(star: Star) -> DataFrame:
    """Monthly revenue, the previous month that has sales, and the rounded change in percent."""
    m = _with_previous(_monthly(star.sales))
    return m.select(
        "month",
        as_double(F.col("r")).alias("revenue"),
        as_double(F.col("p")).alias("prev_month_revenue"),
        pct_round(F.col("r") - F.col("p"), F.col("p")).alias("growth_pct"),
    ).orderBy("month")


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(sale_datetime, '%Y-%m') AS month, SUM(revenue) AS r FROM sales_fact GROUP BY 1),
l AS (SELECT month, r, LAG(r) OVER (ORDER BY month) AS p FROM m)
SELECT month, CAST(r AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS prev_month_revenue,
       {R('100 * (r - p)', 'p')} AS growth_pct
FROM l ORDER BY month
"""


# --------------------------------------------------- top products per region
def top_products_per_region(star: Star, n: int = 3) -> DataFrame:
    """The ``n`` best products of each region by revenue, ranked 1..n without ties.

    The fact is first reduced to one row per customer and product, then joined
    to customers, regions and products.
    """
    cp = star.sales.groupBy("customer_id", "product_id").agg(F.sum("revenue").alias("r"))
    rp = (
        cp.join(star.customers.select("customer_id", "region_id"), "customer_id")
        .join(star.regions.select("region_id", "region_name"), "region_id")
        .join(star.products.select("product_id", "product_name"), "product_id")
        .groupBy("region_name", "product_id", "product_name")
        .agg(F.sum("r").alias("r"))
    )
    w = Window.partitionBy("region_name").orderBy(F.col("r").desc_nulls_last(), F.col("product_id").asc())
    return (
        rp.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("region_name", "rank", "product_name", as_double(F.col("r")).alias("revenue"))
        .orderBy("region_name", "rank")
    )


TOP_PRODUCTS_PER_REGION_SQL = """
WITH a AS (SELECT r.region_name, p.product_id, p.product_name, SUM(s.revenue) AS rv
           FROM sales_fact s JOIN products p ON s.product_id = p.product_id
           JOIN customers c ON s.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
           GROUP BY r.region_name, p.product_id, p.product_name),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY region_name ORDER BY rv DESC NULLS LAST, product_id) AS INTEGER) AS rank FROM a)
SELECT region_name, rank, product_name, CAST(rv AS DOUBLE) AS revenue FROM k WHERE rank <= 3
ORDER BY region_name, rank
"""


# ---------------------------------------------------------- customer segments
def _segment(s, f, vip, vip_frequency, high, mid):
    vip_test = s > dec(vip)
    if vip_frequency is not None:
        vip_test = vip_test & (f > F.lit(int(vip_frequency)))
    return (
        F.when(vip_test, F.lit("VIP"))
        .when(s > dec(high), F.lit("High Value"))
        .when(s > dec(mid), F.lit("Mid Value"))
        .otherwise(F.lit("Low Value"))
    )


def customer_totals(star: Star) -> DataFrame:
    """Per known customer: customer_id, name, type, s (revenue sum), f (distinct sales)."""
    return (
        star.sales.groupBy("customer_id")
        .agg(F.sum("revenue").alias("s"), F.count_distinct("sale_id").alias("f"))
        .join(star.customers.select("customer_id", "customer_name", "customer_type"), "customer_id")
    )


def customer_segments(
    star: Star, vip=50000, vip_frequency: int | None = 1000, high=20000, mid=5000
) -> DataFrame:
    """Segment each customer with sales by revenue and number of sales.

    The first test that holds wins: ``VIP`` (revenue above ``vip`` and more than
    ``vip_frequency`` sales), ``High Value``, ``Mid Value``, else ``Low Value``;
    all comparisons are strict and use the unrounded sum.  With
    ``vip_frequency=None`` the VIP test looks at revenue alone.
    """
    t = customer_totals(star)
    return t.select(
        "customer_id",
        "customer_name",
        "customer_type",
        F.col("f").cast("bigint").alias("frequency"),
        round2(F.col("s")).alias("monetary"),
        _segment(F.col("s"), F.col("f"), vip, vip_frequency, high, mid).alias("segment"),
    ).orderBy(F.col("monetary").desc_nulls_last(), "customer_id")


def _segments_sql(vip_frequency: bool) -> str:
    freq = " AND f > 1000" if vip_frequency else ""
    return f"""
WITH t AS (SELECT customer_id, SUM(revenue) AS s, COUNT(DISTINCT sale_id) AS f FROM sales_fact GROUP BY customer_id)
SELECT t.customer_id, c.customer_name, c.customer_type, f AS frequency, CAST(ROUND(s, 2) AS DOUBLE) AS monetary,
       CASE WHEN s > 50000{freq} THEN 'VIP' WHEN s > 20000 THEN 'High Value'
            WHEN s > 5000 THEN 'Mid Value' ELSE 'Low Value' END AS segment
FROM t JOIN customers c ON t.customer_id = c.customer_id ORDER BY s DESC
"""


CUSTOMER_SEGMENTS_SQL = _segments_sql(True)
CUSTOMER_SEGMENTS_BY_REVENUE_SQL = _segments_sql(False)


# --------------------------------------------------------- declining products
def declining_products(
    star: Star,
    prior_start: str = "2014-07-01",
    recent_start: str = "2014-10-01",
    recent_end: str | None = None,
) -> DataFrame:
    """Products sold in both periods whose recent revenue is strictly lower.

    Prior is ``[prior_start, recent_start)``; recent is ``[recent_start,
    recent_end)`` or open-ended.  One scan computes both sums.
    """
    ts = F.col("sale_datetime")
    in_prior = (ts >= midnight(prior_start)) & (ts < midnight(recent_start))
    in_recent = ts >= midnight(recent_start)
    if recent_end is not None:
        in_recent = in_recent & (ts < midnight(recent_end))
    scan = star.sales.where(ts >= F.least(midnight(prior_start), midnight(recent_start)))
    per = scan.groupBy("product_id").agg(
        F.sum(F.when(in_prior, F.col("revenue"))).alias("prior"),
        F.sum(F.when(in_recent, F.col("revenue"))).alias("recent"),
        F.count_if(in_prior).alias("n_prior"),
        F.count_if(in_recent).alias("n_recent"),
    )
    kept = per.where((F.col("n_prior") > 0) & (F.col("n_recent") > 0) & (F.col("recent") < F.col("prior")))
    return (
        kept.join(star.products.select("product_id", "product_name", "category"), "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            round2(F.col("prior")).alias("prior_period"),
            round2(F.col("recent")).alias("recent_period"),
            pct_round(F.col("recent") - F.col("prior"), F.col("prior")).alias("change_pct"),
        )
        .orderBy(F.col("change_pct").asc_nulls_last(), "product_id")
    )


DECLINING_PRODUCTS_SQL = f"""
WITH a AS (SELECT product_id,
             SUM(revenue) FILTER (WHERE sale_datetime >= TIMESTAMP '2024-07-01' AND sale_datetime < TIMESTAMP '2024-10-01') AS prior,
             SUM(revenue) FILTER (WHERE sale_datetime >= TIMESTAMP '2024-10-01') AS recent,
             COUNT(*) FILTER (WHERE sale_datetime >= TIMESTAMP '2024-07-01' AND sale_datetime < TIMESTAMP '2024-10-01') AS np,
             COUNT(*) FILTER (WHERE sale_datetime >= TIMESTAMP '2024-10-01') AS nr
           FROM sales_fact GROUP BY product_id)
SELECT a.product_id, p.product_name, p.category, CAST(ROUND(prior, 2) AS DOUBLE) AS prior_period,
       CAST(ROUND(recent, 2) AS DOUBLE) AS recent_period, {R('100 * (recent - prior)', 'prior')} AS change_pct
FROM a JOIN products p ON a.product_id = p.product_id
WHERE np > 0 AND nr > 0 AND recent < prior ORDER BY change_pct
"""


# ------------------------------------------------------------- weekday pattern
def _stored_pattern(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.sum("revenue").alias("r"),
        F.count("revenue").alias("priced"),
    ).select(
        key,
        "total_sales",
        div_round(F.col("r"), F.col("priced")).alias("avg_revenue"),
        round2(F.col("r")).alias("total_revenue"),
    )


def weekday_pattern(star: Star) -> DataFrame:
    """Lines, mean and total revenue per stored weekday value, Monday to Sunday.

    Values are grouped exactly as stored, so ``Mon`` or ``monday `` are groups
    of their own and sort before Monday.
    """
    return _stored_pattern(star.sales, "weekday").orderBy(weekday_order(F.col("weekday")), "weekday")


WEEKDAY_PATTERN_SQL = f"""
SELECT weekday, COUNT(*) AS total_sales, {R('SUM(revenue)', 'COUNT(revenue)')} AS avg_revenue,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS total_revenue
FROM sales_fact GROUP BY weekday
ORDER BY coalesce(list_position(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], weekday), 0), weekday
"""


# ---------------------------------------------------------- cumulative revenue
def cumulative_revenue(star: Star, n: int = 100) -> DataFrame:
    """Daily revenue and its running total over the first ``n`` days with sales.

    The ``n`` earliest days are taken first (a top-k), so the running window
    only ever sees ``n`` rows.
    """
    daily = (
        star.sales.groupBy(F.to_date("sale_datetime").alias("d"))
        .agg(F.sum("revenue").alias("t"))
        .orderBy("d")
        .limit(n)
    )
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        F.date_format("d", "yyyy-MM-dd").alias("sale_date"),
        as_double(F.col("t")).alias("daily_total"),
        as_double(F.sum("t").over(w)).alias("cumulative_revenue"),
    ).orderBy("sale_date")


CUMULATIVE_REVENUE_SQL = """
WITH d AS (SELECT CAST(sale_datetime AS DATE) AS d, SUM(revenue) AS t FROM sales_fact GROUP BY 1 ORDER BY 1 LIMIT 100)
SELECT strftime(d, '%Y-%m-%d') AS sale_date, CAST(t AS DOUBLE) AS daily_total,
       CAST(SUM(t) OVER (ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM d ORDER BY d
"""


# ----------------------------------------------------------- cross-sell pairs
def basket_products(star: Star) -> DataFrame:
    """One row per basket (customer, calendar day) and known product: the number of its lines."""
    return (
        star.sales.join(star.products.select("product_id", "product_name"), "product_id")
        .groupBy("customer_id", F.to_date("sale_datetime").alias("day"), "product_id", "product_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def cross_sell_pairs(star: Star, min_count: int = 50, n: int = 10) -> DataFrame:
    """Product-name pairs most often bought by one customer on one day, counting pairs of lines.

    Each basket is first reduced to one row per product with its line count,
    so a pair of products contributes ``lines_a * lines_b`` line pairs; the
    self-join then only pairs distinct products of one basket, never raw lines.
    """
    bp = basket_products(star)
    a = bp.alias("a")
    b = bp.alias("b")
    pairs = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.product_id") < F.col("b.product_id")),
    )
    counted = pairs.groupBy(
        F.col("a.product_name").alias("product_a"), F.col("b.product_name").alias("product_b")
    ).agg(F.sum(F.col("a.lines") * F.col("b.lines")).cast("bigint").alias("co_occurrence"))
    return (
        counted.where(F.col("co_occurrence") > min_count)
        .orderBy(F.col("co_occurrence").desc(), "product_a", "product_b")
        .limit(n)
    )


CROSS_SELL_PAIRS_SQL = """
WITH s AS (SELECT s.customer_id, CAST(s.sale_datetime AS DATE) AS d, s.product_id, p.product_name
           FROM sales_fact s JOIN products p ON s.product_id = p.product_id)
SELECT a.product_name AS product_a, b.product_name AS product_b, CAST(COUNT(*) AS BIGINT) AS co_occurrence
FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.d = b.d AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) > 50
ORDER BY co_occurrence DESC, product_a COLLATE "C", product_b COLLATE "C" LIMIT 10
"""


# -------------------------------------------------------- category yoy growth
def category_yoy_growth(star: Star) -> DataFrame:
    """Yearly revenue per category as stored, with the previous year that has sales and the change."""
    per = star.sales.groupBy("product_id", year_text(F.col("sale_datetime")).alias("year")).agg(
        F.sum("revenue").alias("r")
    )
    cat = (
        per.join(star.products.select("product_id", "category"), "product_id")
        .groupBy("category", "year")
        .agg(F.sum("r").alias("r"))
    )
    w = Window.partitionBy("category").orderBy("year")
    return (
        cat.withColumn("p", F.lag("r").over(w))
        .select(
            "category",
            "year",
            round2(F.col("r")).alias("revenue"),
            round2(F.col("p")).alias("prev_year_revenue"),
            pct_round(F.col("r") - F.col("p"), F.col("p")).alias("yoy_growth_pct"),
        )
        .orderBy("category", "year")
    )


CATEGORY_YOY_GROWTH_SQL = f"""
WITH y AS (SELECT p.category, strftime(s.sale_datetime, '%Y') AS year, SUM(s.revenue) AS r
           FROM sales_fact s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2),
l AS (SELECT *, LAG(r) OVER (PARTITION BY category ORDER BY year) AS p FROM y)
SELECT category, year, CAST(ROUND(r, 2) AS DOUBLE) AS revenue, CAST(ROUND(p, 2) AS DOUBLE) AS prev_year_revenue,
       {R('100 * (r - p)', 'p')} AS yoy_growth_pct
FROM l ORDER BY category, year
"""


# ------------------------------------------------------------ pareto customers
def pareto_customers(star: Star, share="0.8", by_customer: DataFrame | None = None) -> DataFrame:
    """Top customers whose running share of revenue stays within ``share`` of the total.

    A customer's running total covers every customer whose total is at least
    its own, so tied customers pass or fail together; the one crossing the
    line is left out.  Ties are folded into one row per distinct total before
    the running sum, which is spread over range partitions instead of one task.
    ``by_customer`` gives each customer's revenue ``r`` where it is already known.
    """
    if by_customer is None:
        by_customer = star.sales.groupBy("customer_id").agg(F.sum("revenue").alias("r"))
    totals = by_customer.select("customer_id", F.col("r").alias("total")).join(
        star.customers.select("customer_id", "customer_name"), "customer_id"
    )
    distinct_totals = (
        totals.where(F.col("total").isNotNull())
        .groupBy("total")
        .agg(F.sum("total").alias("block"))
    )
    running = running_sum(
        distinct_totals, "total", "block", out="cumulative", descending=True, total_out="grand"
    )
    kept = running.where(F.col("cumulative") <= F.col("grand") * dec(share))
    return (
        totals.join(kept.select("total", "cumulative", "grand"), "total")
        .select(
            "customer_id",
            "customer_name",
            round2(F.col("total")).alias("revenue"),
            pct_round(F.col("cumulative"), F.col("grand")).alias("cumulative_pct"),
        )
        .orderBy(F.col("revenue").desc(), "customer_id")
    )


PARETO_CUSTOMERS_SQL = f"""
WITH t AS (SELECT s.customer_id, c.customer_name, SUM(s.revenue) AS total
           FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id GROUP BY 1, 2),
r AS (SELECT *, SUM(total) OVER (ORDER BY total DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(total) OVER () AS grand FROM t WHERE total IS NOT NULL)
SELECT customer_id, customer_name, CAST(ROUND(total, 2) AS DOUBLE) AS revenue,
       {R('100 * cum', 'grand')} AS cumulative_pct
FROM r WHERE cum <= grand * 0.8 ORDER BY total DESC
"""


# -------------------------------------------------------------- hourly pattern
def hourly_pattern(star: Star) -> DataFrame:
    """Lines, mean and total revenue per stored hour value."""
    return _stored_pattern(star.sales, "hour").orderBy("hour")


HOURLY_PATTERN_SQL = f"""
SELECT hour, COUNT(*) AS total_sales, {R('SUM(revenue)', 'COUNT(revenue)')} AS avg_revenue,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS total_revenue
FROM sales_fact GROUP BY hour ORDER BY hour
"""
