"""Whole-warehouse runs: loading, appending from the feed, de-duplicating and merging in place.

Every run validates before it writes, writes dimensions before the fact, and
reports what it wrote.  Checks report violations without blocking the load;
only a key that is already stored refuses the load, because appending it
would silently duplicate a stored row.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary import model
from dispensary.model import Star
from dispensary.operators import history, quality, transform
from dispensary.operators.ledger import record_of, unrecorded
from dispensary.plans import monthly
from dispensary.session import temporary_tables
from dispensary.sources.warehouse import FACT_CLUSTERING, FACT_PARTITIONS, Warehouse, fact_ranges

log = logging.getLogger(__name__)

LOAD_ORDER = ["products", "regions", "customers", "sales"]
KEY_OF = {"products": ["product_id", "product_code"], "regions": ["region_id", "region_name"], "customers": ["customer_id"], "sales": ["sale_id"]}


def _report(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(t, int(counts.get(t, 0))) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def _key_already_stored(batch: DataFrame, stored: DataFrame, key: str) -> bool:
    """True when some non-NULL key of the batch is already stored.

    Disjoint key ranges (the usual case for appended facts) are settled from
    two min/max aggregates, which Parquet statistics answer cheaply; only
    overlapping ranges need the semi join.
    """
    b = batch.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    s = stored.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    if dict(batch.dtypes)[key] in ("bigint", "int"):
        lo_hi = b.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).first()
        s_lo_hi = s.agg(F.min("k").alias("lo"), F.max("k").alias("hi")).first()
        if lo_hi.lo is None or s_lo_hi.lo is None or lo_hi.hi < s_lo_hi.lo or s_lo_hi.hi < lo_hi.lo:
            return False
    return not b.join(s, "k", "left_semi").isEmpty()


def validate(star: Star, wh: Warehouse) -> DataFrame:
    """All violations of a batch as one table: check, table_name, detail, rows.

    Keys are checked for repeats within the batch; repeats of stored keys are
    the refusal test of :func:`load_warehouse`, which avoids re-reading every
    stored key.  References may point to parents in the batch or already
    stored.
    """
    stored = wh.star()
    regions = star.regions.unionByName(stored.regions)
    products = star.products.unionByName(stored.products)
    customers = star.customers.unionByName(stored.customers)
    nn = quality.check_not_null(star).select(
        F.lit("not_null").alias("check"), "table_name", F.col("column_name").alias("detail"), F.col("null_count").alias("rows")
    )
    uq = quality.check_unique(star).select(
        F.lit("unique").alias("check"), "table_name", F.concat_ws("=", "key_column", "key_value").alias("detail"),
        F.col("occurrences").alias("rows"),
    )
    fk = (
        quality.dangling_references(star.customers, "customer_id", "region_id", regions, "region_id", "customer_region")
        .unionByName(quality.dangling_references(star.sales, "sale_id", "product_id", products, "product_id", "sale_product"))
        .unionByName(quality.dangling_references(star.sales, "sale_id", "customer_id", customers, "customer_id", "sale_customer"))
        .groupBy("edge")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("foreign_key").alias("check"), F.col("edge").alias("table_name"), F.lit("").alias("detail"), "rows")
    )
    return nn.unionByName(uq).unionByName(fk)


def load_warehouse(wh: Warehouse, star: Star, mode: str = "append", sides: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load the four tables after validating them; report rows written per table.

    Violations are written to the warehouse's ``violations`` table and the
    load goes ahead.  In ``append`` mode, if any key of the batch is already
    stored, no table changes and every table reports 0.  ``overwrite``
    replaces the four tables (dimensions first, the fact last).

    An appending load is all or nothing: its rows, and those of ``sides`` for
    side tables, are staged under one load id, the id is recorded in
    ``committed_loads``, and then the staged folders move into the tables.  A
    load that fails before the record leaves no trace in the tables; one that
    fails later is finished by the next run.
    """
    spark = wh.spark
    wh.create_if_missing()
    recover_loads(wh)
    tables = {k: model.conform(v, model.TABLE_COLUMNS[k]) for k, v in star.tables().items()}
    batch = Star(**tables)
    sides = {"violations": validate(batch, wh), **(sides or {})}
    if mode == "overwrite":
        for side, rows in sides.items():
            wh.append(side, rows)
        return _report(spark, {table: wh.replace(table, tables[table]) for table in LOAD_ORDER})
    if mode != "append":
        raise ValueError(f"unknown load mode {mode!r}")
    stored = wh.star().tables()
    for table in LOAD_ORDER:
        for key in KEY_OF[table]:
            if _key_already_stored(tables[table], stored[table], key):
                log.warning("load refused: %s.%s repeats a stored key", table, key)
                return _report(spark, {})
    load_id = uuid.uuid4().hex
    counts = {table: wh.stage(table, rows, load_id) for table, rows in {**sides, **tables}.items()}
    wh.append("committed_loads", spark.createDataFrame([(load_id,)], "load_id string"))
    publish_load(wh, load_id)
    return _report(spark, counts)


def publish_load(wh: Warehouse, load_id: str) -> None:
    """Move all staged rows of a committed load into their tables, the fact last."""
    for table in ["violations", "quarantine", *LOAD_ORDER]:
        wh.publish(table, load_id)


def quarantine_feed(wh: Warehouse, feed: DataFrame, day_first: bool = False) -> DataFrame:
    """Write feed lines that cannot be loaded to the ``quarantine`` table and return it."""
    lines = quality.quarantine_lines(feed, day_first)
    wh.append("quarantine", lines)
    return wh.read("quarantine")


def warehouse_load_from_feed(
    wh: Warehouse, feed: DataFrame, products: DataFrame, regions: DataFrame, customers: DataFrame, day_first: bool = False
) -> DataFrame:
    """Create the warehouse, build the fact from the feed, validate, load; report rows per table.

    Lines whose datum does not parse go to the quarantine table instead of the
    fact, unless the load is refused.  The report gives the rows each table
    holds after the run.
    """
    wh.create_if_missing()
    quarantined = quality.quarantine_lines(feed, day_first).where(F.col("reason") == "bad_datum")
    with temporary_tables(wh.spark):
        star = transform.build_star(feed, products, regions, customers, day_first)
        load_warehouse(wh, star, sides={"quarantine": quarantined})
    counts = {t: wh.read(t).count() for t in LOAD_ORDER}
    return _report(wh.spark, counts)


def recover_loads(wh: Warehouse) -> None:
    """Finish publishing loads that were recorded but whose files are still staged."""
    staged = wh.staged_loads()
    committed = {
        r.load_id
        for record in ("loaded_lines", "committed_loads")
        if staged and wh.exists(record)
        for r in wh.read(record).where(F.col("load_id").isin(staged)).select("load_id").distinct().collect()
    }
    for load_id in staged:
        if load_id in committed:
            publish_load(wh, load_id)


def append_feed_to_fact(
    wh: Warehouse, feed: DataFrame, products: DataFrame, customers: DataFrame, day_first: bool = False
) -> DataFrame:
    """Append the feed's new sale lines to the stored fact and return the appended rows.

    Lines already recorded in ``loaded_lines`` are skipped, so running again
    over the same feed appends nothing.  New ids continue after the stored
    maximum, in order of time, product, file and line.

    The load survives a failure at any point: the new fact rows are first
    written to a staging folder, then the loaded lines are recorded with the
    load's id (the commit point), then the staged folder is moved into the
    fact.  A run that finds a recorded but unpublished load finishes moving
    it before doing anything else; a load that failed before its lines were
    recorded is not part of the fact and its lines are loaded again.
    """
    recover_loads(wh)
    load_id = uuid.uuid4().hex
    top = monthly.last_sale_id(wh)
    fresh = unrecorded(feed, wh.read("loaded_lines")) if wh.exists("loaded_lines") else feed
    with temporary_tables(wh.spark):
        hours = transform.stage_hours(fresh, day_first)
        wh.stage("sales", transform.number_sales(hours, products, customers, start_id=top + 1), load_id)
        # Recorded as loaded below, unreadable lines would otherwise be lost.
        unreadable = hours.where("sale_datetime IS NULL").withColumn("reason", F.lit("bad_datum"))
        wh.stage("quarantine", unreadable.select("feed_file", "line_no", "arrived_at", "datum", "reason"), load_id)
        wh.append("loaded_lines", record_of(hours).withColumn("load_id", F.lit(load_id)))
    publish_load(wh, load_id)
    return wh.read_loads("sales", [load_id]).drop("load_id")


def dedupe_fact(wh: Warehouse) -> DataFrame:
    """Replace the stored fact with its distinct rows and return them."""
    sales = wh.read("sales")
    # In the order of the layout, so that rows are dealt out and sorted once for both purposes.
    keys = [*FACT_PARTITIONS, *FACT_CLUSTERING]
    ordered = fact_ranges(sales).select(*keys, *(c for c in sales.columns if c not in keys))
    wh.replace("sales", quality.dedupe_rows(ordered).select(*sales.columns), ranged=True)
    return wh.read("sales")


def upsert_customers(wh: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge change messages into the stored customers table in place and return it."""
    wh.replace("customers", history.current_customers(wh.read("customers"), updates))
    return wh.read("customers")


def run_pipeline(
    spark: SparkSession,
    csv_path: str,
    warehouse_root: str,
    products: DataFrame,
    regions: DataFrame,
    customers: DataFrame,
    day_first: bool = False,
) -> DataFrame:
    """The whole run from delivered CSV files: create the warehouse, read, build, validate, load.

    Returns the rows each table holds afterwards.
    """
    from dispensary.sources.feed import read_feed_csv

    wh = Warehouse(spark, warehouse_root)
    return warehouse_load_from_feed(wh, read_feed_csv(spark, csv_path), products, regions, customers, day_first)
