"""Tables that steer planning: the sales cube, customer retention, demand and suppliers.

The drill-down table, the retention table and the supplier table give exact
figures; the demand forecast is an estimate that reports its own past quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.calendar import year_month
from dispensary.functions.numeric import duck_div_round, pct_round
from dispensary.model import Star
from dispensary.plans.common import dealt_out, distinct_ids

R = duck_div_round

# Days that a forecast covers, and that its quality is shown for.
HORIZON_DAYS = 28
# Days of sales that a forecast rests on: eight of each weekday.
HISTORY_DAYS = 56


def sales_cube(star: Star) -> DataFrame:
    """Sales by month, region, category and customer type, with every subtotal; NULL means all values.

    A sale belongs to one customer, and a customer to one region and type.  So the fact is first
    reduced to one row per customer, month and category, and then to one for each of the four subsets of these two.  Region and
    type can then be added up over customers: counting rows counts customers, without a distinct
    count over the sixteen-fold fact.
    """
    amounts = [F.sum("transactions").alias("transactions"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    keys = ["customer_id", "month", "category"]
    lines = star.sales.join(F.broadcast(star.products.select("product_id", "category")), "product_id").select(
        "customer_id", year_month(F.col("sale_datetime")).alias("month"), "category", "sale_id", "quantity", "revenue"
    )
    placed = dealt_out(lines, *keys).withColumn("first", distinct_ids(*keys)).groupBy(*keys).agg(
        F.sum("first").alias("transactions"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    customer, month, category = F.col("customer_id"), F.col("month"), F.col("category")
    per_customer = placed.groupingSets(
        [[customer], [customer, month], [customer, category], [customer, month, category]], customer, month, category
    ).agg(F.grouping_id().alias("level"), *amounts)
    homes = star.customers.join(star.regions, "region_id").select("customer_id", "region_name", "customer_type")
    fixed = [F.col("level"), month, category]
    region, kind = F.col("region_name"), F.col("customer_type")
    cube = per_customer.join(homes, "customer_id").groupingSets(
        [fixed, [*fixed, region], [*fixed, kind], [*fixed, region, kind]], *fixed, region, kind
    ).agg(F.count(F.lit(1)).alias("customers"), *amounts)
    return cube.select(
        "month", "region_name", "category", "customer_type", "transactions", "customers",
        F.col("units").cast("decimal(38,9)").alias("units"), F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


SALES_CUBE_SQL = """
SELECT strftime(s.sale_datetime, '%Y-%m') AS month, r.region_name, p.category, c.customer_type,
       COUNT(DISTINCT s.sale_id) AS transactions, COUNT(DISTINCT s.customer_id) AS customers,
       CAST(SUM(s.quantity) AS DECIMAL(38,9)) AS units, CAST(SUM(s.revenue) AS DECIMAL(38,2)) AS revenue
FROM sales_fact s JOIN products p ON s.product_id = p.product_id JOIN customers c ON s.customer_id = c.customer_id
JOIN regions r ON c.region_id = r.region_id
GROUP BY CUBE (1, 2, 3, 4) HAVING COUNT(*) > 0
"""


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """How many of the customers who first bought in a month still buy in each later month.

    A cohort has a row for every month up to the latest one with sales, also where nobody bought.
    """
    month = F.trunc("sale_datetime", "month")
    active = sales.select("customer_id", month.alias("month")).distinct()
    # A customer has at most one row a month here, so these windows stay small.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where("cohort = month").select("cohort", F.col("active").alias("cohort_size"))
    last = sales.agg(F.max("sale_datetime")).select(F.trunc("max(sale_datetime)", "month")).scalar()
    months = F.sequence("cohort", last, F.expr("interval 1 month"))
    rows = sizes.select("*", F.posexplode(months).alias("months_since", "month")).join(counts, ["cohort", "month"], "left")
    still = F.coalesce("active", F.lit(0)).cast("bigint")
    return rows.select(
        year_month(F.col("cohort")).alias("cohort_month"), "months_since", "cohort_size", still.alias("active_customers"),
        pct_round(still, F.col("cohort_size"), scale=0).alias("retention_pct"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', sale_datetime) AS m FROM sales_fact),
f AS (SELECT customer_id, MIN(m) AS c FROM a GROUP BY 1),
z AS (SELECT c, COUNT(*) AS n FROM f GROUP BY 1),
g AS (SELECT c, n, unnest(range(CAST(date_diff('month', c, (SELECT MAX(m) FROM a)) AS BIGINT) + 1)) AS k FROM z),
b AS (SELECT f.c, date_diff('month', f.c, a.m) AS k, COUNT(*) AS n FROM a JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, CAST(g.k AS INTEGER) AS months_since, g.n AS cohort_size,
       coalesce(b.n, 0) AS active_customers, {R('100 * coalesce(b.n, 0)', 'g.n', scale=0)} AS retention_pct
FROM g LEFT JOIN b ON g.c = b.c AND g.k = b.k
"""


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Daily units of each product for the next four weeks, and for the last four to judge the method.

    A forecast is the mean of the product's daily units over the eight weeks before the forecast
    period, moved halfway to the mean of the same weekday.  The last four weeks are forecast from
    the sales before them alone.  ``actual_units`` is NULL for days to come.
    """
    # One date: as a literal it lets the scan skip all but the last weeks of the fact.
    latest = sales.agg(F.max(F.to_date("sale_datetime"))).first()[0]
    today = F.lit(latest).cast("date")
    before = F.date_sub(today, HORIZON_DAYS)
    start = F.date_sub(before, HISTORY_DAYS).cast("timestamp_ntz")
    daily = sales.where(F.col("sale_datetime") >= start).groupBy("product_id", F.to_date("sale_datetime").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    seen = daily.select("*", F.explode(F.array(before, today)).alias("known_to")).where(
        (F.col("day") <= F.col("known_to")) & (F.col("day") > F.date_sub("known_to", HISTORY_DAYS))
    )
    of_weekday = [F.coalesce(F.sum(F.when(F.weekday("day") == d, F.col("units"))), F.lit(0)).cast("double") for d in range(7)]
    habits = seen.groupBy("product_id", "known_to").agg(
        (F.sum("units").cast("double") / HISTORY_DAYS).alias("mean"), F.array(*of_weekday).alias("by_weekday")
    )
    days = F.sequence(F.date_add(before, 1), F.date_add(today, HORIZON_DAYS))
    known_to = F.when(F.col("day") <= today, before).otherwise(today)
    rows = sales.select("product_id").distinct().select("product_id", F.explode(days).alias("day")).withColumn("known_to", known_to)
    same_weekday = F.get("by_weekday", F.weekday("day")) / (HISTORY_DAYS // 7)
    return rows.join(habits, ["product_id", "known_to"], "left").join(daily, ["product_id", "day"], "left").select(
        "product_id",
        "day",
        F.when(F.col("day") <= today, F.coalesce("units", F.lit(0))).cast("decimal(38,9)").alias("actual_units"),
        F.greatest(F.coalesce((F.col("mean") + same_weekday) / 2, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
    )


def product_suppliers(lines: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Suppliers of each product: since when, until when, and their share of its order lines.

    Order lines are first reduced to one row per product and supplier; those naming an unknown
    product or supplier drop out.  ``suppliers`` is 1 for a product that depends on a single one.
    """
    shipped = F.to_date("l_shipdate")
    pairs = lines.groupBy(F.col("l_partkey").alias("product_id"), F.col("l_suppkey").alias("supplier_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.min(shipped).alias("first_supplied"), F.max(shipped).alias("last_supplied")
    )
    known = pairs.join(parts.select(F.col("p_partkey").alias("product_id")), "product_id", "left_semi").join(
        suppliers.select(F.col("s_suppkey").alias("supplier_id"), F.col("s_name").alias("supplier_name")), "supplier_id"
    )
    totals = known.groupBy("product_id").agg(F.sum("lines").alias("all_lines"), F.count(F.lit(1)).alias("suppliers"))
    return known.join(totals, "product_id").select(
        "product_id", "supplier_id", "supplier_name", "lines", "first_supplied", "last_supplied",
        pct_round(F.col("lines"), F.col("all_lines"), scale=0).alias("share_pct"), "suppliers",
    )


PRODUCT_SUPPLIERS_SQL = f"""
WITH k AS (SELECT l_partkey AS product_id, l_suppkey AS supplier_id, s_name AS supplier_name, CAST(l_shipdate AS DATE) AS d
           FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey),
t AS (SELECT product_id, COUNT(*) AS n, COUNT(DISTINCT supplier_id) AS suppliers FROM k GROUP BY 1)
SELECT product_id, supplier_id, supplier_name, COUNT(*) AS lines, MIN(d) AS first_supplied, MAX(d) AS last_supplied,
       {R('100 * COUNT(*)', 'ANY_VALUE(n)', scale=0)} AS share_pct, ANY_VALUE(suppliers) AS suppliers
FROM k JOIN t USING (product_id) GROUP BY 1, 2, 3
"""


def _quotient(a: F.Column, b: F.Column) -> F.Column:
    """``a / b`` in cents, rounded half away from zero without error; ``a`` is in cents times the unit of ``b``."""
    twice = 2 * F.abs(a) + b
    return F.signum(a).cast("int") * ((twice - twice % (2 * b)) / (2 * b)).cast("decimal(38,0)")


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each year's change in revenue per product, split into volume, price and product mix.

    Volume is what the product would have gained had it grown like all units together, price what its dearer
    or cheaper units made, and mix the rest: its units grew faster or slower than the others.  A
    year needs sales in the year before.  The fact is reduced to one row a year and product first.
    """
    counted = sales.where("quantity IS NOT NULL AND revenue IS NOT NULL")
    whole = lambda c, places: (F.sum(c) * 10**places).cast("decimal(38,0)")
    own = counted.groupBy(F.year("sale_datetime").alias("year"), "product_id").agg(whole("revenue", 2).alias("r"), whole("quantity", 9).alias("u"))
    before = own.select((F.col("year") + 1).alias("year"), "product_id", F.col("r").alias("r0"), F.col("u").alias("u0"))
    years = own.groupBy("year").agg(F.sum("u").cast("decimal(38,0)").alias("all"))
    totals = years.join(years.select((F.col("year") + 1).alias("year"), F.col("all").alias("all0")), "year")
    rows = own.join(before, ["year", "product_id"], "full").na.fill(0, ["r", "r0", "u", "u0"]).join(totals, "year")
    # Whole numbers throughout: cents, and units of the ninth decimal place.
    volume = F.when(F.col("all0") > 0, _quotient(F.col("r0") * (F.col("all") - F.col("all0")), F.col("all0"))).otherwise(0)
    price = F.when(F.col("u0") > 0, _quotient(F.col("r") * F.col("u0") - F.col("r0") * F.col("u"), F.col("u0"))).otherwise(0)
    cents = rows.select("year", "product_id", (F.col("r") - F.col("r0")).alias("change"), volume.alias("volume"), price.alias("price"))
    amount = lambda c: (c.cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")
    return cents.select(
        "year", "product_id", amount(F.col("change")).alias("revenue_change"), amount(F.col("volume")).alias("volume_effect"),
        amount(F.col("price")).alias("price_effect"), amount(F.col("change") - F.col("volume") - F.col("price")).alias("mix_effect"),
    )


REVENUE_CHANGE_DRIVERS_SQL = """
WITH g AS (SELECT CAST(year(sale_datetime) AS INTEGER) AS y, product_id AS p, CAST(SUM(revenue) * 100 AS HUGEINT) AS r,
                  CAST(SUM(quantity) * 1000000000 AS HUGEINT) AS u
           FROM sales_fact WHERE quantity IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2),
t AS (SELECT y, CAST(SUM(u) AS HUGEINT) AS a FROM g GROUP BY 1),
j AS (SELECT coalesce(n.y, o.y + 1) AS y, coalesce(n.p, o.p) AS p, coalesce(n.r, 0) AS r, coalesce(n.u, 0) AS u,
             coalesce(o.r, 0) AS r0, coalesce(o.u, 0) AS u0
      FROM g n FULL JOIN g o ON n.y = o.y + 1 AND n.p = o.p),
k AS (SELECT j.*, b.a AS a0, r0 * (t.a - b.a) AS v, r * u0 - r0 * u AS w FROM j JOIN t ON j.y = t.y JOIN t b ON j.y = b.y + 1),
e AS (SELECT y, p, r - r0 AS c, CASE WHEN a0 > 0 THEN sign(v) * ((2 * abs(v) + a0) // (2 * a0)) ELSE 0 END AS v,
             CASE WHEN u0 > 0 THEN sign(w) * ((2 * abs(w) + u0) // (2 * u0)) ELSE 0 END AS w FROM k)
SELECT y AS year, p AS product_id, c / 100.0 AS revenue_change, v / 100.0 AS volume_effect, w / 100.0 AS price_effect,
       (c - v - w) / 100.0 AS mix_effect FROM e
"""

# Periods of four weeks that a customer's habits are read from, and whose outcomes teach what they mean.
HABIT_PERIODS, TAUGHT_PERIODS = 13, 6


def repeat_purchase_forecast(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """How likely each customer is to buy in the next four weeks, and in the last four, to judge the method.

    Time is cut into periods of four weeks that end with the latest sale, and a customer becomes one number
    with a bit for each period with a purchase.  Its habit is how many of the last thirteen periods
    had one, and how long ago the latest was.  The forecast is the share of customers with that
    habit who bought in the following period, over the six periods before the one forecast; where few had
    it, those with as many active periods count too.  ``bought`` is NULL for the period to come.
    """
    latest = sales.agg(F.max(F.to_date("sale_datetime")).alias("latest"))
    ago = F.floor(F.date_diff("latest", F.to_date("sale_datetime")) / HORIZON_DAYS).cast("int")
    past = sales.select("customer_id", "sale_datetime").join(F.broadcast(latest)).select("customer_id", ago.alias("ago"))
    bit = F.when(F.col("ago") < 62, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("ago"))).otherwise(0)
    known = past.groupBy("customer_id").agg(F.bit_or(bit).alias("active"), F.max("ago").alias("first"))
    # ``known_to`` counts periods back: 0 forecasts the period to come, 1 the last one, and so on.
    seen = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(TAUGHT_PERIODS + 1))).alias("known_to")).where("first >= known_to")
    before = F.call_function("shiftright", F.col("active"), F.col("known_to")).bitwiseAND(F.lit(2**HABIT_PERIODS - 1))
    since = F.when(F.col("before") == 0, HABIT_PERIODS).otherwise(F.bit_count(F.expr("(before & -before) - 1")))
    habits = seen.withColumn("before", before).select(
        "customer_id", "known_to", F.bit_count("before").alias("often"), F.least(since, F.lit(3)).alias("since"),
        F.when(F.col("known_to") > 0, F.getbit("active", F.greatest(F.col("known_to") - 1, F.lit(0))) == 1).alias("bought"),
    ).checkpoint()
    taught = habits.where("known_to > 0").select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("target")).where(
        (F.col("known_to") > F.col("target")) & (F.col("known_to") <= F.col("target") + TAUGHT_PERIODS)
    )
    counts = lambda *keys: taught.groupBy(F.col("target").alias("known_to"), *keys)
    share = lambda few, n, prior: (few + 4 * prior) / (n + 4)
    overall = counts().agg(F.avg(F.col("bought").cast("int")).alias("p"))
    by_number = counts("often").agg(F.count_if("bought").alias("b1"), F.count(F.lit(1)).alias("n1"))
    by_habit = counts("often", "since").agg(F.count_if("bought").alias("b2"), F.count(F.lit(1)).alias("n2"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    joined = (
        habits.where("known_to < 2").join(customers.select("customer_id").distinct(), "customer_id")
        .join(overall, "known_to", "left").join(by_number, ["known_to", "often"], "left").join(by_habit, ["known_to", "often", "since"], "left")
        .join(F.broadcast(latest))
    )
    rough = share(zero("b1"), zero("n1"), F.coalesce("p", F.lit(0.5)))
    return joined.select(
        F.date_add("latest", 1 - HORIZON_DAYS * F.col("known_to")).alias("period_start"), "customer_id", "bought",
        share(zero("b2"), zero("n2"), rough).alias("buy_probability"),
    )
