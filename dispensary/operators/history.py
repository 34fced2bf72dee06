"""Customer change history: versions, point-in-time regions and in-place merges.

Change messages carry only the columns that changed (NULL means unchanged)
and are applied per customer in order of ``changed_at`` then ``update_id``.
Repeated messages (same ``update_id``) are copies and apply once; messages
for customers the dimension does not hold are ignored.  Histories are
ordered globally (customer, then time) and processed over range partitions,
so one customer with a large share of the messages or sales is still spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.operators.numbering import carry_forward, consecutive_ids

TRACKED = ["customer_name", "customer_type", "region_id"]


def known_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Each distinct message once, restricted to customers the dimension holds."""
    return updates.dropDuplicates(["update_id"]).join(customers.select("customer_id"), "customer_id", "left_semi")


def customer_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer with its validity range.

    Version 1 is the stored row (valid_from NULL); each applied message makes
    the next version, carrying forward the last non-NULL value of each column.
    Versions are numbered over one global order (customer, then time), values
    are carried forward with a distributed running maximum, and the next
    version's start is found by joining on the consecutive position, so no
    customer's history is ever sorted in a single task.
    """
    base = customers.select(
        "customer_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("update_id"),
        *TRACKED, F.lit(0).alias("__step"),
    )
    changes = known_updates(customers, updates).select(
        "customer_id", "changed_at", "update_id", *TRACKED, F.lit(1).alias("__step")
    )
    order = ["customer_id", "__step", "changed_at", "update_id"]
    events = consecutive_ids(base.unionByName(changes), order, out="__seq")
    carried = carry_forward(events, order, "customer_id", TRACKED)
    first = carried.groupBy("customer_id").agg(F.min("__seq").alias("__first"))
    following = carried.select(
        F.col("customer_id").alias("__c"), (F.col("__seq") - 1).alias("__seq"), F.col("changed_at").alias("valid_to")
    )
    nxt = carried.join(
        following, (carried["__seq"] == following["__seq"]) & (carried["customer_id"] == following["__c"]), "left"
    ).drop(following["__seq"])
    return nxt.join(first, "customer_id").select(
        "customer_id",
        (F.col("__seq") - F.col("__first") + 1).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        *TRACKED,
    )


def current_customers(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The dimension after applying every message: each column's latest non-NULL update wins.

    One aggregate per customer picks, for each column, the value of the latest
    message that sets it; applying the same messages again changes nothing.
    """
    order = [F.col("changed_at"), F.col("update_id")]
    latest = known_updates(customers, updates).groupBy("customer_id").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(c) for c in TRACKED]
    )
    merged = customers.alias("c").join(latest.alias("u"), "customer_id", "left")
    return merged.select(
        "customer_id", *[F.coalesce(F.col(f"u.{c}.v"), F.col(f"c.{c}")).alias(c) for c in TRACKED]
    )


def region_revenue_point_in_time(sales: DataFrame, customers: DataFrame, updates: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and distinct sales per region, using each customer's region at the time of the sale.

    An as-of lookup without a range join: the fact, reduced to one row per
    customer, or per customer and sale time for those whose region changed, is
    merged into one time line per customer with
    the stored region (first) and every region change; a distributed running
    maximum carries the latest region forward to each sale.  A change at the
    same instant as a sale applies to it; at one instant the higher update id
    wins.  Neither a hot customer nor a customer with many changes makes a
    large join or a single-task sort.
    """
    moved = (
        known_updates(customers, updates).where(F.col("region_id").isNotNull()).select("customer_id").distinct()
        .withColumn("moved", F.lit(True))
    )
    # The time of a sale matters only for customers whose region ever changed.
    time = F.when(F.col("moved"), F.col("sale_datetime"))
    per = sales.join(moved, "customer_id", "left").groupBy("customer_id", time.alias("t")).agg(
        F.sum("revenue").alias("r"), F.count_distinct("sale_id").alias("n")
    )
    stored = customers.select(
        "customer_id",
        F.lit(None).cast("timestamp_ntz").alias("t"),
        F.lit(0).alias("__kind"),
        F.lit(None).cast("bigint").alias("__uid"),
        "region_id",
        F.lit(None).cast("decimal(38,2)").alias("r"),
        F.lit(None).cast("bigint").alias("n"),
    )
    moves = (
        known_updates(customers, updates)
        .where(F.col("region_id").isNotNull())
        .select(
            "customer_id",
            F.col("changed_at").alias("t"),
            F.lit(1).alias("__kind"),
            F.col("update_id").alias("__uid"),
            "region_id",
            F.lit(None).cast("decimal(38,2)").alias("r"),
            F.lit(None).cast("bigint").alias("n"),
        )
    )
    sold = per.select(
        "customer_id",
        "t",
        F.lit(2).alias("__kind"),
        F.lit(None).cast("bigint").alias("__uid"),
        F.lit(None).cast("bigint").alias("region_id"),
        F.col("r").cast("decimal(38,2)").alias("r"),
        "n",
    )
    timeline = stored.unionByName(moves).unionByName(sold)
    placed = carry_forward(timeline, ["customer_id", "t", "__kind", "__uid"], "customer_id", ["region_id"])
    return (
        placed.where(F.col("__kind") == 2)
        .join(regions.select("region_id", "region_name"), "region_id")
        .groupBy("region_name")
        .agg(F.sum("r").cast("double").alias("revenue"), F.sum("n").cast("bigint").alias("transactions"))
    )


CUSTOMER_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM customer_updates WHERE customer_id IN (SELECT customer_id FROM customers)),
e AS (SELECT customer_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS update_id, customer_name, customer_type, region_id, 0 AS step FROM customers
      UNION ALL SELECT customer_id, changed_at, update_id, customer_name, customer_type, region_id, 1 FROM u)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, changed_at AS valid_from, LEAD(changed_at) OVER w AS valid_to,
       LAST_VALUE(customer_name IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_name,
       LAST_VALUE(customer_type IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS customer_type,
       LAST_VALUE(region_id IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS region_id
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY step, changed_at, update_id)
"""
UPSERT_CUSTOMERS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM customer_updates),
l AS (SELECT customer_id,
             arg_max(customer_name, (changed_at, update_id)) FILTER (WHERE customer_name IS NOT NULL) AS n,
             arg_max(customer_type, (changed_at, update_id)) FILTER (WHERE customer_type IS NOT NULL) AS t,
             arg_max(region_id, (changed_at, update_id)) FILTER (WHERE region_id IS NOT NULL) AS r
      FROM u GROUP BY customer_id)
SELECT c.customer_id, coalesce(l.n, c.customer_name) AS customer_name, coalesce(l.t, c.customer_type) AS customer_type,
       coalesce(l.r, c.region_id) AS region_id
FROM customers c LEFT JOIN l ON c.customer_id = l.customer_id
"""
REGION_REVENUE_POINT_IN_TIME_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM customer_updates WHERE region_id IS NOT NULL),
s AS (SELECT s.sale_id, s.revenue, s.sale_datetime, c.customer_id, c.region_id AS home FROM sales_fact s JOIN customers c ON s.customer_id = c.customer_id),
p AS (SELECT s.*, (SELECT arg_max(u.region_id, (u.changed_at, u.update_id)) FROM u
                   WHERE u.customer_id = s.customer_id AND u.changed_at <= s.sale_datetime) AS moved FROM s)
SELECT r.region_name, CAST(SUM(p.revenue) AS DOUBLE) AS revenue, COUNT(DISTINCT p.sale_id) AS transactions
FROM p JOIN regions r ON r.region_id = coalesce(p.moved, p.home) GROUP BY 1
"""
