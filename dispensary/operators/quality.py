"""Integrity checks and repairs of the warehouse and the feed.

Parquet tables accept NULLs in required columns, repeated keys and dangling
references, so the constraints a relational warehouse enforces on insert are
run here as table-level jobs.  Each check returns its violations; an empty
result means valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.calendar import weekday_name
from dispensary.functions.timeparse import parse_datetime
from dispensary.model import CUSTOMER_TYPES, REQUIRED_COLUMNS, UNIQUE_KEYS, Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(star: Star, required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """table_name, column_name, null_count for every required column holding NULLs.

    One aggregate per table counts the NULLs of all its required columns in a
    single scan.
    """
    frames = []
    tables = star.tables()
    for table, cols in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "null_count")
        frames.append(long.select(F.lit(table).alias("table_name"), "column_name", "null_count"))
    return _union(frames).where(F.col("null_count") > 0)


def check_unique(star: Star, keys: list[tuple[str, str]] = UNIQUE_KEYS, existing: Star | None = None) -> DataFrame:
    """table_name, key_column, key_value (text as stored), occurrences for every repeated key value.

    With ``existing``, stored rows count too, so a key that is new in this
    batch but already stored is reported.
    """
    tables = star.tables()
    stored = existing.tables() if existing is not None else {}
    frames = []
    for table, key in keys:
        values = tables[table].select(F.col(key).alias("v"))
        if table in stored:
            values = values.unionByName(stored[table].select(F.col(key).alias("v")))
        dup = values.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            dup.where(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                F.col("v").cast("string").alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def dangling_references(child: DataFrame, child_id: str, ref: str, parent: DataFrame, parent_key: str, edge: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent.

    Missing reference values are found on distinct values first (a partial
    aggregate, so a hot key costs nothing), then the child rows holding them
    are picked with a semi join against that small set.
    """
    refs = child.where(F.col(ref).isNotNull()).select(F.col(ref).alias("__ref")).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias("__ref")), "__ref", "left_anti")
    rows = child.join(missing, child[ref] == missing["__ref"], "left_semi")
    return rows.select(
        F.lit(edge).alias("edge"), F.col(child_id).cast("bigint").alias("child_id"), F.col(ref).cast("bigint").alias("missing_id")
    )


def check_foreign_keys(star: Star) -> DataFrame:
    """edge, child_id, missing_id for customers without a region and sales without product or customer."""
    return _union(
        [
            dangling_references(star.customers, "customer_id", "region_id", star.regions, "region_id", "customer_region"),
            dangling_references(star.sales, "sale_id", "product_id", star.products, "product_id", "sale_product"),
            dangling_references(star.sales, "sale_id", "customer_id", star.customers, "customer_id", "sale_customer"),
        ]
    )


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each defaulted column the input omits; a present column, NULLs included, is kept."""
    for column, value in defaults.items():
        if column not in df.columns:
            df = df.withColumn(column, F.lit(value))
    return df


def fact_value_checks(sales: DataFrame) -> DataFrame:
    """sale_id, rule, value for every line whose quantity or revenue is not positive (NULL passes)."""
    checks = F.array(
        F.struct(F.lit("quantity_positive").alias("rule"), F.col("quantity").cast("decimal(38,9)").alias("value")),
        F.struct(F.lit("revenue_positive").alias("rule"), F.col("revenue").cast("decimal(38,9)").alias("value")),
    )
    return (
        sales.select("sale_id", F.explode(checks).alias("c"))
        .select("sale_id", "c.rule", "c.value")
        .where(F.col("value") <= 0)
    )


def calendar_consistency_check(sales: DataFrame) -> DataFrame:
    """sale_id, field, stored, derived for every stored calendar value that disagrees with the timestamp."""
    ts = F.col("sale_datetime")
    fields = F.array(
        F.struct(F.lit("year").alias("field"), F.col("year").cast("string").alias("stored"), F.year(ts).cast("string").alias("derived")),
        F.struct(F.lit("month").alias("field"), F.col("month").cast("string").alias("stored"), F.month(ts).cast("string").alias("derived")),
        F.struct(F.lit("hour").alias("field"), F.col("hour").cast("string").alias("stored"), F.hour(ts).cast("string").alias("derived")),
        F.struct(F.lit("weekday").alias("field"), F.col("weekday").alias("stored"), weekday_name(ts).alias("derived")),
    )
    exploded = sales.select("sale_id", F.explode(fields).alias("f")).select("sale_id", "f.field", "f.stored", "f.derived")
    return exploded.where(F.col("stored").isNull() | ~F.col("stored").eqNullSafe(F.col("derived")))


def repair_sale_datetime(sales: DataFrame) -> DataFrame:
    """sale_id, sale_datetime and repaired_datetime for lines parsed day first.

    A line needs repair when its timestamp's month differs from the stored
    month and swapping day and month gives a valid time in the stored year and
    month; the time of day is kept.
    """
    ts = F.col("sale_datetime")
    swapped = F.try_make_timestamp_ntz(
        F.year(ts), F.dayofmonth(ts), F.month(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )
    candidate = sales.select("sale_id", "sale_datetime", "year", "month", swapped.alias("repaired_datetime"))
    return candidate.where(
        (F.month(ts) != F.col("month"))
        & F.col("repaired_datetime").isNotNull()
        & (F.year("repaired_datetime") == F.col("year"))
        & (F.month("repaired_datetime") == F.col("month"))
    ).select("sale_id", "sale_datetime", "repaired_datetime")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (NULLs compare equal), so a batch appended twice counts once.

    Copies are found by sorting, which takes less memory than a table of all rows.  Rows that
    were dealt out by some of their columns before stay where they are.
    """
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(df.columns[0]))
    return df.withColumn("__copy", copy).where("__copy = 1").drop("__copy")


def customer_dimension_cleanup(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """customer_id, customer_type in canonical spelling (NULL if unknown) and region_ok."""
    t = F.lower(F.trim(F.col("customer_type")))
    canonical = F.lit(None).cast("string")
    for name in reversed(CUSTOMER_TYPES):
        canonical = F.when(t == name.lower(), F.lit(name)).otherwise(canonical)
    known = regions.select("region_id").distinct().withColumn("__ok", F.lit(True))
    return customers.join(known, "region_id", "left").select(
        "customer_id",
        canonical.alias("customer_type"),
        F.coalesce(F.col("__ok"), F.lit(False)).alias("region_ok"),
    )


# --------------------------------------------------------------------- feed
def quarantine_lines(feed: DataFrame, day_first: bool = False) -> DataFrame:
    """Feed rows that cannot be loaded, with the reason: bad_datum, else missing_calendar."""
    bad_datum = parse_datetime(F.col("datum"), day_first).isNull()
    missing = F.col("year").isNull() | F.col("month").isNull() | F.col("hour").isNull() | F.col("weekday_name").isNull()
    reason = F.when(bad_datum, F.lit("bad_datum")).when(missing, F.lit("missing_calendar"))
    return feed.select("feed_file", "line_no", "arrived_at", "datum", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def feed_delivery_audit(feed: DataFrame, day_first: bool = False) -> DataFrame:
    """Per feed file: copies received, lines, stored rows, first and last arrival, last hour and delay."""
    per = feed.groupBy("feed_file").agg(
        F.count_distinct("arrived_at").alias("deliveries"),
        F.count_distinct("line_no").alias("lines"),
        F.count(F.lit(1)).alias("stored_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.max(parse_datetime(F.col("datum"), day_first)).alias("last_hour"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("last_hour"), F.col("first_arrival"))
    return per.select(
        "feed_file",
        "deliveries",
        "lines",
        "stored_rows",
        "first_arrival",
        "last_arrival",
        "last_hour",
        F.floor(seconds / F.lit(86400)).cast("int").alias("delay_days"),
    )


# --------------------------------------------------- DuckDB statements (checks)
FACT_VALUE_CHECKS_SQL = """
SELECT sale_id, 'quantity_positive' AS rule, CAST(quantity AS DECIMAL(38,9)) AS value FROM sales_fact WHERE quantity <= 0
UNION ALL
SELECT sale_id, 'revenue_positive', CAST(revenue AS DECIMAL(38,9)) FROM sales_fact WHERE revenue <= 0
"""
CALENDAR_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT sale_id, CAST(year AS VARCHAR) AS sy, CAST(year(sale_datetime) AS VARCHAR) AS dy,
                  CAST(month AS VARCHAR) AS sm, CAST(month(sale_datetime) AS VARCHAR) AS dm,
                  CAST(hour AS VARCHAR) AS sh, CAST(hour(sale_datetime) AS VARCHAR) AS dh,
                  weekday AS sw, dayname(sale_datetime) AS dw FROM sales_fact)
SELECT sale_id, 'year' AS field, sy AS stored, dy AS derived FROM d WHERE sy IS NULL OR sy IS DISTINCT FROM dy
UNION ALL SELECT sale_id, 'month', sm, dm FROM d WHERE sm IS NULL OR sm IS DISTINCT FROM dm
UNION ALL SELECT sale_id, 'hour', sh, dh FROM d WHERE sh IS NULL OR sh IS DISTINCT FROM dh
UNION ALL SELECT sale_id, 'weekday', sw, dw FROM d WHERE sw IS NULL OR sw IS DISTINCT FROM dw
"""
REPAIR_SALE_DATETIME_SQL = """
WITH c AS (SELECT sale_id, sale_datetime, year, month,
                  TRY(make_timestamp(year(sale_datetime), day(sale_datetime), month(sale_datetime),
                      hour(sale_datetime), minute(sale_datetime), second(sale_datetime))) AS repaired_datetime
           FROM sales_fact)
SELECT sale_id, sale_datetime, repaired_datetime FROM c
WHERE month(sale_datetime) <> month AND repaired_datetime IS NOT NULL
  AND year(repaired_datetime) = year AND month(repaired_datetime) = month
"""
CUSTOMER_DIMENSION_CLEANUP_SQL = """
SELECT c.customer_id,
       CASE lower(trim(c.customer_type)) WHEN 'hospital' THEN 'Hospital' WHEN 'retail pharmacy' THEN 'Retail Pharmacy'
            WHEN 'online pharmacy' THEN 'Online Pharmacy' END AS customer_type,
       c.region_id IS NOT NULL AND EXISTS (SELECT 1 FROM regions r WHERE r.region_id = c.region_id) AS region_ok
FROM customers c
"""
CHECK_FOREIGN_KEYS_SQL = """
SELECT 'customer_region' AS edge, customer_id AS child_id, region_id AS missing_id FROM customers
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
UNION ALL
SELECT 'sale_product', sale_id, product_id FROM sales_fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'sale_customer', sale_id, customer_id FROM sales_fact
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
"""
CHECK_UNIQUE_SQL = """
SELECT 'products' AS table_name, 'product_id' AS key_column, CAST(product_id AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL SELECT 'products', 'product_code', product_code, COUNT(*) FROM products WHERE product_code IS NOT NULL GROUP BY product_code HAVING COUNT(*) > 1
UNION ALL SELECT 'regions', 'region_id', CAST(region_id AS VARCHAR), COUNT(*) FROM regions WHERE region_id IS NOT NULL GROUP BY region_id HAVING COUNT(*) > 1
UNION ALL SELECT 'regions', 'region_name', region_name, COUNT(*) FROM regions WHERE region_name IS NOT NULL GROUP BY region_name HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'sales', 'sale_id', CAST(sale_id AS VARCHAR), COUNT(*) FROM sales_fact WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING COUNT(*) > 1
"""
DEDUPE_SALES_FACT_SQL = "SELECT DISTINCT * FROM sales_fact"
APPLY_DEFAULTS_SQL = "SELECT region_id, region_name, 'Estavia' AS country, zone FROM regions"


def _not_null_sql() -> str:
    stored = {"products": "products", "regions": "regions", "customers": "customers", "sales": "sales_fact"}
    arms = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            arms.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
                f"FROM {stored[table]}"
            )
    return "SELECT * FROM (" + " UNION ALL ".join(arms) + ") WHERE null_count > 0"


CHECK_NOT_NULL_SQL = _not_null_sql()


def _duck_parse(col: str) -> str:
    from dispensary.functions.timeparse import duck_parse_datetime

    return duck_parse_datetime(col, day_first=False)


FEED_QUARANTINE_SQL = f"""
SELECT feed_file, line_no, arrived_at, datum,
       CASE WHEN {_duck_parse('datum')} IS NULL THEN 'bad_datum' ELSE 'missing_calendar' END AS reason
FROM hourly_feed
WHERE {_duck_parse('datum')} IS NULL OR year IS NULL OR month IS NULL OR hour IS NULL OR weekday_name IS NULL
"""
FEED_DELIVERY_AUDIT_SQL = f"""
WITH a AS (SELECT feed_file, COUNT(DISTINCT arrived_at) AS deliveries, COUNT(DISTINCT line_no) AS lines,
                  COUNT(*) AS stored_rows, MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival,
                  MAX({_duck_parse('datum')}) AS last_hour
           FROM hourly_feed GROUP BY feed_file)
SELECT *, CAST(floor(date_diff('second', last_hour, first_arrival) / 86400) AS INTEGER) AS delay_days FROM a
"""
PARSE_TIMESTAMPS_SQL = f"SELECT feed_file, line_no, datum, {_duck_parse('datum')} AS sale_datetime FROM hourly_feed"
