"""How busy the business is: active customers over any period, and hours with unusual revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.operators.approx import HLL_LG_K


def daily_customers(sales: DataFrame) -> DataFrame:
    """A summary (``sketch``) of the customers who bought on each day; days without sales have none.

    Sketches merge without counting a customer twice, so they answer any period; a day's takes 16 kB at most.
    """
    day = F.to_date("sale_datetime")
    active = sales.groupBy(day.alias("day")).agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("sketch"))
    days = sales.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first IS NOT NULL")
    return days.select(F.explode(F.sequence("first", "last")).alias("day")).join(active, "day", "left")


def customers_between(daily: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of customers active from one day to another, both included; one row."""
    merged = daily.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).agg(F.hll_union_agg("sketch").alias("all"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).alias("customers"))


def rolling_active_customers(daily: DataFrame, periods: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """The estimated number of customers active in the periods that end with each day.

    Summaries are merged over 2, 4, 8 ... days; two such stretches, which may overlap, cover any
    period.  So a year takes nine merges a day, not 365.  The window has one row a day.
    """
    def merged(a: Column, b: Column) -> Column:
        return F.when(a.isNotNull() & b.isNotNull(), F.hll_union(a, b)).otherwise(F.coalesce(a, b))

    order = Window.orderBy("day")
    found, span, stretch = daily.withColumn("stretch", F.col("sketch")), 1, F.col("stretch")
    for days in sorted(periods):
        while 2 * span <= days:
            found, span = found.withColumn("stretch", merged(stretch, F.lag("stretch", span).over(order))), 2 * span
        whole = merged(stretch, F.lag("stretch", days - span).over(order)) if days > span else stretch
        found = found.withColumn(f"last_{days}", F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("bigint"))
    counts = F.array(*(F.struct(F.lit(d).alias("days"), F.col(f"last_{d}").alias("customers")) for d in periods))
    return found.select("day", F.inline(counts))


def _median(values: Column) -> Column:
    """The exact median of a sorted array of decimals: the mean of the middle two of an even number."""
    middle = lambda v, k: F.get(v, F.floor((F.size(v) + k) / 2).cast("int"))
    half = F.lit("0.5").cast("decimal(2,1)")
    return F.get(F.transform(F.array(values), lambda v: ((middle(v, -1) + middle(v, 0)) * half).cast("decimal(28,4)")), F.lit(0))


def unusual_sales_hours(sales: DataFrame, factor: int = 8) -> DataFrame:
    """Hours whose revenue lies far from what is usual for their weekday and hour of the day.

    Usual is the median, and the spread is the median distance from it, so the outliers themselves hardly
    count.  Hours without sales count with a revenue of 0.  An hour is unusual beyond ``factor``
    times the spread.  The fact is reduced to one row an hour first; a slot then holds one
    row a week.
    """
    # Days and hours of the wall clock: truncating would give a timestamp in the session's zone.
    sold = sales.groupBy(F.to_date("sale_datetime").alias("day"), F.hour("sale_datetime").alias("hour")).agg(F.sum("revenue").alias("revenue"))
    ends = sold.agg(F.min(F.struct("day", "hour")).alias("first"), F.max(F.struct("day", "hour")).alias("last")).where("first IS NOT NULL")
    hours = (
        ends.select("*", F.explode(F.sequence("first.day", "last.day")).alias("day"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .where(F.struct("day", "hour").between(F.col("first"), F.col("last")))
    )
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(26,2)")
    slots = hours.join(sold, ["day", "hour"], "left").groupBy(F.weekday("day").alias("weekday"), "hour").agg(
        F.collect_list(F.struct("day", revenue.alias("revenue"))).alias("hours")
    )
    # As a lambda's argument, the median is computed once a slot and not once for every hour compared with it.
    distances = lambda usual: F.sort_array(F.transform("hours.revenue", lambda r: F.abs(r - usual)))
    figures = F.transform(F.array(_median(F.sort_array("hours.revenue"))), lambda usual: F.struct(
        usual.alias("usual_revenue"), _median(distances(usual)).alias("spread")
    ))
    return (
        slots.select("hour", "hours", F.inline(figures))
        .where("spread > 0")
        .select("hour", "usual_revenue", "spread", F.inline("hours"))
        .where(F.abs(F.col("revenue") - F.col("usual_revenue")) > factor * F.col("spread"))
        .select(
            (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
            F.col("usual_revenue").cast("decimal(38,4)").alias("usual_revenue"),
            F.col("spread").cast("decimal(38,4)").alias("spread"),
        )
    )


UNUSUAL_SALES_HOURS_SQL = """
WITH h AS (SELECT date_trunc('hour', sale_datetime) AS h, SUM(revenue) AS r FROM sales_fact GROUP BY 1),
a AS (SELECT unnest(generate_series((SELECT MIN(h) FROM h), (SELECT MAX(h) FROM h), INTERVAL 1 HOUR)) AS h),
f AS (SELECT a.h, dayofweek(a.h) AS d, hour(a.h) AS k, CAST(coalesce(h.r, 0) AS DECIMAL(26,4)) AS r FROM a LEFT JOIN h ON a.h = h.h),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY d, k ORDER BY r) AS i, COUNT(*) OVER (PARTITION BY d, k) AS n FROM f),
m AS (SELECT d, k, CAST(SUM(r) * CASE WHEN COUNT(*) = 2 THEN 0.5 ELSE 1.0 END AS DECIMAL(28,4)) AS usual
      FROM o WHERE i IN ((n + 1) // 2, (n + 2) // 2) GROUP BY 1, 2),
v AS (SELECT f.*, usual, abs(r - usual) AS away FROM f JOIN m USING (d, k)),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY d, k ORDER BY away) AS i, COUNT(*) OVER (PARTITION BY d, k) AS n FROM v),
s AS (SELECT d, k, CAST(SUM(away) * CASE WHEN COUNT(*) = 2 THEN 0.5 ELSE 1.0 END AS DECIMAL(28,4)) AS spread
      FROM w WHERE i IN ((n + 1) // 2, (n + 2) // 2) GROUP BY 1, 2)
SELECT v.h AS hour_start, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(usual AS DECIMAL(38,4)) AS usual_revenue,
       CAST(spread AS DECIMAL(38,4)) AS spread
FROM v JOIN s USING (d, k) WHERE spread > 0 AND away > 8 * spread
"""
