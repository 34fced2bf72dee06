"""Follow-up figures: concentration, gaps, shares, peak hours, basket reach, calendar, promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.calendar import weekday_name
from dispensary.functions.numeric import as_double, div_round, duck_div_round, pct_round
from dispensary.model import Star
from dispensary.plans import reports

R = duck_div_round


def top_product_revenue_share(star: Star, n: int = 3) -> DataFrame:
    """One row: the revenue of the ``n`` best products and its share of all revenue.

    Products rank as in the top-products report; the total covers every line,
    unknown products included.  The per-product table is small, so one window
    over it ranks and one aggregate sums.
    """
    per = star.sales.groupBy("product_id").agg(F.sum("revenue").alias("r"))
    known = per.join(star.products.select("product_id").withColumn("__known", F.lit(True)), "product_id", "left")
    # One row per product id: a dimension-sized table.
    rank = F.when(
        F.col("__known"),
        F.row_number().over(Window.orderBy(F.col("__known").desc_nulls_last(), F.col("r").desc_nulls_last(), "product_id")),
    )
    ranked = known.withColumn("__rank", rank)
    agg = ranked.agg(
        F.sum(F.when(F.col("__rank") <= n, F.col("r"))).alias("top"),
        F.sum("r").alias("total"),
    )
    return agg.select(
        F.lit(n).cast("int").alias("top_n"),
        as_double(F.col("top")).alias("top_revenue"),
        as_double(F.col("total")).alias("total_revenue"),
        pct_round(F.col("top"), F.col("total")).alias("share_pct"),
    )


TOP_PRODUCT_REVENUE_SHARE_SQL = f"""
WITH a AS (SELECT product_id, SUM(revenue) AS r FROM sales_fact GROUP BY product_id),
k AS (SELECT a.*, ROW_NUMBER() OVER (ORDER BY r DESC NULLS LAST, a.product_id) AS rk FROM a JOIN products p USING (product_id)),
t AS (SELECT SUM(r) AS top FROM k WHERE rk <= 3), g AS (SELECT SUM(revenue) AS total FROM sales_fact)
SELECT CAST(3 AS INTEGER) AS top_n, CAST(top AS DOUBLE) AS top_revenue, CAST(total AS DOUBLE) AS total_revenue,
       {R('100 * top', 'total')} AS share_pct FROM t, g
"""


def regional_gap_to_leader(star: Star) -> DataFrame:
    """Each region's revenue against the mean region and the leading region, in percent.

    With k regions and total S, ``(r - S/k) / (S/k) = (k*r - S) / S``, so the
    share against the mean is an exact integer ratio.
    """
    from dispensary.plans.dashboard import regional_revenue_exact

    reg = regional_revenue_exact(star)
    # One row per region: a dimension-sized window.
    whole = Window.partitionBy()
    with_stats = reg.select(
        "region_name",
        "r",
        F.count("r").over(whole).alias("k"),
        F.sum("r").over(whole).alias("s"),
        F.max("r").over(whole).alias("lead"),
    )
    return with_stats.select(
        "region_name",
        as_double(F.col("r")).alias("revenue"),
        pct_round(F.col("r") * F.col("k") - F.col("s"), F.col("s")).alias("pct_vs_mean"),
        pct_round(F.col("r") - F.col("lead"), F.col("lead")).alias("pct_vs_leader"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "region_name")


REGIONAL_GAP_TO_LEADER_SQL = f"""
WITH a AS (SELECT r.region_name, SUM(s.revenue) AS rv FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id
           JOIN regions r ON c.region_id = r.region_id GROUP BY 1),
b AS (SELECT *, COUNT(rv) OVER () AS k, SUM(rv) OVER () AS s, MAX(rv) OVER () AS lead FROM a)
SELECT region_name, CAST(rv AS DOUBLE) AS revenue, {R('100 * (rv * k - s)', 's')} AS pct_vs_mean,
       {R('100 * (rv - lead)', 'lead')} AS pct_vs_leader FROM b
"""


def segment_revenue_share(star: Star, vip=50000, vip_frequency: int | None = 1000, high=20000, mid=5000) -> DataFrame:
    """Customers and revenue per segment and each segment's share of segmented revenue."""
    t = reports.customer_totals(star)
    seg = t.withColumn("segment", reports._segment(F.col("s"), F.col("f"), vip, vip_frequency, high, mid))
    per = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("s").alias("r"))
    # At most four rows.
    total = F.sum("r").over(Window.partitionBy())
    return per.select(
        "segment", "customers", as_double(F.col("r")).alias("revenue"), pct_round(F.col("r"), total).alias("revenue_pct")
    )


SEGMENT_REVENUE_SHARE_SQL = f"""
WITH t AS (SELECT customer_id, SUM(revenue) AS s, COUNT(DISTINCT sale_id) AS f FROM sales_fact
           WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id),
g AS (SELECT CASE WHEN s > 50000 AND f > 1000 THEN 'VIP' WHEN s > 20000 THEN 'High Value'
                  WHEN s > 5000 THEN 'Mid Value' ELSE 'Low Value' END AS segment, s FROM t),
a AS (SELECT segment, COUNT(*) AS customers, SUM(s) AS r FROM g GROUP BY 1)
SELECT segment, customers, CAST(r AS DOUBLE) AS revenue, {R('100 * r', 'SUM(r) OVER ()')} AS revenue_pct FROM a
"""


def customer_type_volume_ratio(star: Star, reference: str = "Retail Pharmacy") -> DataFrame:
    """Each customer type's distinct sales relative to the type stored exactly as ``reference``."""
    from dispensary.plans.common import per_customer

    per = (
        per_customer(star.sales)
        .join(star.customers.select("customer_id", "customer_type"), "customer_id")
        .groupBy("customer_type")
        .agg(F.sum("sales").cast("bigint").alias("transactions"))
    )
    # One row per customer type.
    ref = F.max(F.when(F.col("customer_type") == F.lit(reference), F.col("transactions"))).over(Window.partitionBy())
    return per.select("customer_type", "transactions", div_round(F.col("transactions"), ref).alias("ratio_to_retail"))


CUSTOMER_TYPE_VOLUME_RATIO_SQL = f"""
WITH a AS (SELECT c.customer_type, COUNT(DISTINCT s.sale_id) AS tx FROM sales_fact s
           JOIN customers c ON s.customer_id = c.customer_id GROUP BY 1)
SELECT customer_type, tx AS transactions,
       {R('tx', "MAX(CASE WHEN customer_type = 'Retail Pharmacy' THEN tx END) OVER ()")} AS ratio_to_retail FROM a
"""


def peak_hour_span(star: Star, width: int = 5) -> DataFrame:
    """The run of ``width`` consecutive hours (no wrap past midnight) with the most revenue."""
    spark = star.sales.sparkSession
    hourly = star.sales.where(F.col("hour").between(0, 23)).groupBy("hour").agg(F.sum("revenue").alias("r"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    day = hours.join(hourly, "hour", "left").select("hour", F.coalesce(F.col("r"), F.lit(0)).alias("r"))
    # Twenty-four rows.
    ahead = Window.orderBy("hour").rowsBetween(0, width - 1)
    spans = day.select(
        F.col("hour").alias("start_hour"),
        (F.col("hour") + width - 1).cast("int").alias("end_hour"),
        F.sum("r").over(ahead).alias("span"),
        F.sum("r").over(Window.partitionBy()).alias("all_hours"),
    ).where(F.col("start_hour") <= 24 - width)
    best = spans.orderBy(F.col("span").desc(), "start_hour").limit(1)
    return best.select(
        F.col("start_hour").cast("int").alias("start_hour"),
        "end_hour",
        as_double(F.col("span")).alias("revenue"),
        pct_round(F.col("span"), F.col("all_hours")).alias("share_pct"),
    )


PEAK_HOUR_SPAN_SQL = f"""
WITH h AS (SELECT range AS hour FROM range(24)),
r AS (SELECT hour, SUM(revenue) AS r FROM sales_fact WHERE hour BETWEEN 0 AND 23 GROUP BY hour),
d AS (SELECT h.hour, coalesce(r.r, 0) AS r FROM h LEFT JOIN r ON h.hour = r.hour),
s AS (SELECT hour AS start_hour, hour + 4 AS end_hour,
             SUM(r) OVER (ORDER BY hour ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS span, SUM(r) OVER () AS allh FROM d)
SELECT CAST(start_hour AS INTEGER) AS start_hour, CAST(end_hour AS INTEGER) AS end_hour, CAST(span AS DOUBLE) AS revenue,
       {R('100 * span', 'allh')} AS share_pct
FROM s WHERE start_hour <= 19 ORDER BY span DESC, start_hour LIMIT 1
"""


def pair_basket_share(star: Star) -> DataFrame:
    """For each pair of known products, the baskets (customer, day) holding both and their share of all baskets.

    The fact is reduced once to the distinct products of each basket; the pair
    self-join and the count of all baskets both read that table, so a basket
    contributes at most one row per product however many lines it has.
    """
    contents = star.sales.select("customer_id", F.to_date("sale_datetime").alias("day"), "product_id").distinct()
    held = contents.join(star.products.select("product_id"), "product_id", "left_semi")
    a, b = held.alias("a"), held.alias("b")
    pairs = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.product_id") < F.col("b.product_id")),
    )
    counted = pairs.groupBy(
        F.col("a.product_id").alias("product_a_id"), F.col("b.product_id").alias("product_b_id")
    ).agg(F.count(F.lit(1)).alias("baskets"))
    all_baskets = contents.select("customer_id", "day").distinct().agg(F.count(F.lit(1))).scalar()
    return counted.select("product_a_id", "product_b_id", "baskets", pct_round(F.col("baskets"), all_baskets).alias("basket_pct"))


PAIR_BASKET_SHARE_SQL = f"""
WITH h AS (SELECT DISTINCT customer_id, CAST(sale_datetime AS DATE) AS d, product_id FROM sales_fact
           WHERE product_id IN (SELECT product_id FROM products)),
n AS (SELECT COUNT(*) AS nb FROM (SELECT DISTINCT customer_id, CAST(sale_datetime AS DATE) FROM sales_fact)),
p AS (SELECT a.product_id AS product_a_id, b.product_id AS product_b_id, COUNT(*) AS baskets
      FROM h a JOIN h b ON a.customer_id = b.customer_id AND a.d = b.d AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a_id, product_b_id, baskets, {R('100 * baskets', 'nb')} AS basket_pct FROM p, n
"""


def calendar_dimension(sales: DataFrame) -> DataFrame:
    """One row per day from the first to the last sale date, with calendar parts and has_sales."""
    days = sales.select(F.to_date("sale_datetime").alias("date_key")).where(F.col("date_key").isNotNull())
    span = days.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    # One row holding the span; the exploded array has one entry per calendar day.
    every = span.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    sold = days.distinct().withColumn("has_sales", F.lit(True))
    d = F.col("date_key")
    return every.join(sold, "date_key", "left").select(
        "date_key",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday_name(d).alias("weekday"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.coalesce(F.col("has_sales"), F.lit(False)).alias("has_sales"),
    )


CALENDAR_DIMENSION_SQL = """
WITH s AS (SELECT MIN(CAST(sale_datetime AS DATE)) AS lo, MAX(CAST(sale_datetime AS DATE)) AS hi FROM sales_fact),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_key FROM s),
h AS (SELECT DISTINCT CAST(sale_datetime AS DATE) AS date_key FROM sales_fact)
SELECT d.date_key, CAST(year(d.date_key) AS INTEGER) AS year, CAST(quarter(d.date_key) AS INTEGER) AS quarter,
       CAST(month(d.date_key) AS INTEGER) AS month, CAST(day(d.date_key) AS INTEGER) AS day_of_month,
       dayname(d.date_key) AS weekday, dayofweek(d.date_key) IN (0, 6) AS is_weekend, h.date_key IS NOT NULL AS has_sales
FROM d LEFT JOIN h ON d.date_key = h.date_key
"""


def _daily_revenue(star: Star, windows: DataFrame) -> DataFrame:
    """Revenue per product, customer's region and day, on the days that ``windows`` cover.

    ``windows`` has the columns ``w_product``, ``w_first`` and ``w_last``.  Sale lines outside them are left
    out before anything is shuffled; the result is sized by calendar and dimensions, not by lines.
    """
    day = F.to_date("sale_datetime")
    covered = (F.col("product_id") == F.col("w_product")) & (day >= F.col("w_first")) & (day <= F.col("w_last"))
    claimed = star.sales.select("customer_id", "product_id", "sale_datetime", "revenue").join(windows, covered, "left_semi")
    per_customer = claimed.groupBy("customer_id", "product_id", day.alias("day")).agg(F.sum("revenue").alias("r"))
    placed = per_customer.join(star.customers.select("customer_id", "region_id"), "customer_id", "left")
    return placed.groupBy("product_id", "region_id", "day").agg(F.sum("r").alias("r"))


def promotion_sales_lift(promotions: DataFrame, star: Star) -> DataFrame:
    """Revenue of each promoted product during its campaign against the equally long period before.

    The fact is first reduced to revenue per product, region and day, from which each promotion
    sums the days of its two windows.
    """
    last_day = star.sales.agg(F.max(F.to_date("sale_datetime"))).scalar()
    p = promotions.select(
        "promo_id",
        F.col("product_id").alias("p_product"),
        F.col("region_id").alias("p_region"),
        F.col("starts_on"),
        F.coalesce(F.col("ends_on"), last_day).alias("ends"),
    ).withColumn("days", F.datediff("ends", "starts_on") + 1)
    p = p.withColumn("base_start", F.date_sub("starts_on", F.greatest(F.col("days"), F.lit(0)).cast("int")))
    valid = F.col("days") > 0
    daily = _daily_revenue(
        star, p.where(valid).select(F.col("p_product").alias("w_product"), F.col("base_start").alias("w_first"), F.col("ends").alias("w_last"))
    )
    match = (
        (F.col("product_id") == F.col("p_product"))
        & (F.col("p_region").isNull() | (F.col("region_id") == F.col("p_region")))
        & (F.col("day") >= F.col("base_start"))
        & (F.col("day") <= F.col("ends"))
    )
    joined = p.where(valid).join(daily, match)
    sums = joined.groupBy("promo_id").agg(
        F.sum(F.when(F.col("day") >= F.col("starts_on"), F.col("r"))).alias("promo"),
        F.sum(F.when(F.col("day") < F.col("starts_on"), F.col("r"))).alias("base"),
    )
    out = p.join(sums, "promo_id", "left")
    promo = F.when(valid, F.coalesce(F.col("promo"), F.lit(0)))
    base = F.when(valid, F.coalesce(F.col("base"), F.lit(0)))
    return out.select(
        "promo_id",
        F.when(valid, F.col("days")).otherwise(F.lit(0)).cast("int").alias("days"),
        as_double(promo).alias("promo_revenue"),
        as_double(base).alias("baseline_revenue"),
        pct_round(promo - base, base).alias("lift_pct"),
    )


PROMOTION_SALES_LIFT_SQL = f"""
WITH d AS (SELECT s.product_id, c.region_id, CAST(s.sale_datetime AS DATE) AS day, SUM(s.revenue) AS r
           FROM sales_fact s LEFT JOIN customers c ON s.customer_id = c.customer_id GROUP BY 1, 2, 3),
m AS (SELECT MAX(CAST(sale_datetime AS DATE)) AS last_day FROM sales_fact),
p AS (SELECT promo_id, product_id, region_id, starts_on, coalesce(ends_on, last_day) AS ends,
             date_diff('day', starts_on, coalesce(ends_on, last_day)) + 1 AS days FROM promotions, m),
a AS (SELECT p.promo_id,
             SUM(CASE WHEN d.day >= p.starts_on THEN d.r END) AS promo, SUM(CASE WHEN d.day < p.starts_on THEN d.r END) AS base
      FROM p JOIN d ON d.product_id = p.product_id AND (p.region_id IS NULL OR d.region_id = p.region_id)
       AND d.day >= p.starts_on - CAST(p.days AS INTEGER) AND d.day <= p.ends WHERE p.days > 0 GROUP BY 1)
SELECT p.promo_id, CAST(CASE WHEN days > 0 THEN days ELSE 0 END AS INTEGER) AS days,
       CASE WHEN days > 0 THEN CAST(coalesce(promo, 0) AS DOUBLE) END AS promo_revenue,
       CASE WHEN days > 0 THEN CAST(coalesce(base, 0) AS DOUBLE) END AS baseline_revenue,
       CASE WHEN days > 0 THEN {R('100 * (coalesce(promo, 0) - coalesce(base, 0))', 'coalesce(base, 0)')} END AS lift_pct
FROM p LEFT JOIN a ON p.promo_id = a.promo_id
"""


def promotion_overlap_report(promotions: DataFrame, star: Star) -> DataFrame:
    """Pairs of campaigns for one product that share days, and the revenue that both or several claim.

    A campaign without an end goes on; one that ends before it starts is ignored.  It claims the
    sales of its product on its days, in its region if it has one.  ``shared_revenue`` is what both
    campaigns of a pair claim, ``contested_revenue`` what two or more campaigns of the product claim.
    """
    end = F.coalesce(F.col("ends_on"), F.lit("9999-12-31").cast("date"))
    p = promotions.select("promo_id", F.col("product_id").alias("w_product"), F.col("region_id").alias("w_region"),
                          F.col("starts_on").alias("w_first"), end.alias("w_last"), "ends_on").where("w_last >= w_first").distinct()
    daily = _daily_revenue(star, p)

    def claims(c: str) -> F.Column:
        of = lambda name: F.col(f"{c}.{name}")
        here = of("w_region").isNull() | (of("w_region") == F.col("region_id"))
        return (of("w_product") == F.col("product_id")) & here & (F.col("day") >= of("w_first")) & (F.col("day") <= of("w_last"))

    a, b = p.alias("a"), p.alias("b")
    pairs = a.join(
        b,
        (F.col("a.w_product") == F.col("b.w_product")) & (F.col("a.promo_id") < F.col("b.promo_id"))
        & (F.col("a.w_first") <= F.col("b.w_last")) & (F.col("b.w_first") <= F.col("a.w_last")),
    )
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")
    # Pairs without a sale stay: the join keeps them with no revenue.
    shared = pairs.join(daily, claims("a") & claims("b"), "left").groupBy(
        F.col("a.w_product").alias("product_id"), F.col("a.promo_id").alias("promo_a"), F.col("b.promo_id").alias("promo_b"),
        F.greatest("a.w_first", "b.w_first").alias("overlap_from"), F.least("a.ends_on", "b.ends_on").alias("overlap_to"),
    ).agg(money("r").alias("shared_revenue"))
    contested = (
        daily.join(p.alias("c"), claims("c")).groupBy("product_id", "region_id", "day")
        .agg(F.count_distinct("promo_id").alias("campaigns"), F.max("r").alias("r")).where("campaigns > 1")
        .groupBy("product_id").agg(money("r").alias("contested"))
    )
    return shared.join(contested, "product_id", "left").select(
        *shared.columns, F.coalesce("contested", F.lit(0)).cast("decimal(38,2)").alias("contested_revenue")
    )


PROMOTION_OVERLAP_REPORT_SQL = """
WITH p AS (SELECT promo_id, product_id, region_id, starts_on, ends_on FROM promotions
           UNION SELECT promo_id, product_id, region_id, starts_on, ends_on FROM team_promotions),
v AS (SELECT *, coalesce(ends_on, DATE '9999-12-31') AS last_on FROM p WHERE ends_on IS NULL OR ends_on >= starts_on),
s AS (SELECT row_number() OVER () AS n, s.product_id, c.region_id, CAST(s.sale_datetime AS DATE) AS day, s.revenue
      FROM sales_fact s LEFT JOIN customers c ON s.customer_id = c.customer_id),
k AS (SELECT s.n, s.product_id, s.revenue, v.promo_id FROM s JOIN v ON s.product_id = v.product_id
      AND s.day BETWEEN v.starts_on AND v.last_on AND (v.region_id IS NULL OR v.region_id = s.region_id)),
c AS (SELECT product_id, SUM(revenue) AS r FROM (SELECT n, product_id, ANY_VALUE(revenue) AS revenue FROM k
      GROUP BY n, product_id HAVING COUNT(*) > 1) GROUP BY product_id),
h AS (SELECT a.promo_id AS a, b.promo_id AS b, SUM(a.revenue) AS r FROM k a JOIN k b ON a.n = b.n AND a.promo_id < b.promo_id GROUP BY 1, 2)
SELECT a.product_id, a.promo_id AS promo_a, b.promo_id AS promo_b, greatest(a.starts_on, b.starts_on) AS overlap_from,
       least(a.ends_on, b.ends_on) AS overlap_to, CAST(coalesce(h.r, 0) AS DECIMAL(38,2)) AS shared_revenue,
       CAST(coalesce(c.r, 0) AS DECIMAL(38,2)) AS contested_revenue
FROM v a JOIN v b ON a.product_id = b.product_id AND a.promo_id < b.promo_id AND a.starts_on <= b.last_on AND b.starts_on <= a.last_on
LEFT JOIN h ON h.a = a.promo_id AND h.b = b.promo_id LEFT JOIN c ON c.product_id = a.product_id
"""
