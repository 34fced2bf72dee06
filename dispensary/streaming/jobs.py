"""Streaming ingest of the feed and streaming KPIs over the feed and the fact.

Feed streams drop lines already seen by earlier batches using a ledger of
loaded lines, a table on storage that is joined, not held in memory, so the
de-duplication covers the whole history of the stream.  One of its rows stands for up to
64 lines of a file (see :mod:`dispensary.operators.ledger`).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary import model
from dispensary.functions.calendar import year_month
from dispensary.functions.numeric import as_double, div_round
from dispensary.operators import quality, transform
from dispensary.operators.ledger import LEDGER_COLUMNS, record_of, unrecorded
from dispensary.operators.numbering import consecutive_ids, running_max_before
from dispensary.session import temporary_tables
from dispensary.sources.feed import FEED_COLUMNS
from dispensary.streaming.state import BatchLog, VersionedTable, run_stream

FEED_SCHEMA = model.ddl(FEED_COLUMNS)
SALES_SCHEMA = model.ddl(model.SALES_COLUMNS)
LINE_KEYS = ["feed_file", "line_no"]
# Landed files that a batch takes at most; what a batch costs beyond its files is then paid rarely.
FILES_PER_BATCH = 1000


def _ledger(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, f"{root}/ledger", model.ddl(LEDGER_COLUMNS))


def feed_stream(spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """The feed landing folder (or file pattern) as a stream, bound by column name."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def fact_stream(spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Fact files as a stream, bound by column name."""
    return spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)


def _new_lines(batch: DataFrame, ledger: BatchLog, batch_id: int) -> DataFrame:
    """The batch's lines (earliest copy of each) that no earlier batch loaded."""
    return unrecorded(transform.first_deliveries(batch), ledger.read(before=batch_id))


# ------------------------------------------------------------ feed ingest
def stream_feed_ingest(
    spark: SparkSession,
    source: str,
    state_dir: str,
    products: DataFrame,
    customers: DataFrame,
    day_first: bool = False,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each landed feed file's sale lines to the fact; returns the fact written so far.

    Per batch: drop lines earlier batches loaded, quarantine lines whose datum
    does not parse, build priced sale lines with drawn customers, number them
    after the largest id of earlier batches, then record the loaded lines.
    """
    root = state_dir.rstrip("/")
    fact = BatchLog(spark, f"{root}/fact", SALES_SCHEMA, partition_by=["year", "month"])
    ids = VersionedTable(spark, f"{root}/ids", "last_id bigint")
    ledger = _ledger(spark, root)
    quarantine = BatchLog(
        spark, f"{root}/quarantine", "feed_file string, line_no bigint, arrived_at timestamp_ntz, datum string, reason string"
    )

    # The customer dimension is static for the run: number it once for every batch's draws.
    numbered = transform.numbered_customers(customers)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_lines(batch, ledger, batch_id).persist()
        try:
            quarantine.write(batch_id, quality.quarantine_lines(fresh, day_first).where(F.col("reason") == "bad_datum"))
            top = ids.before(batch_id).agg(F.max("last_id")).first()[0] or 0
            with temporary_tables(spark):
                lines = transform.draw_customers(
                    transform.feed_sale_lines(fresh, products, day_first), customers, numbered=numbered
                )
                with_ids = consecutive_ids(
                    lines, ["sale_datetime", "product_id", "feed_file", "line_no"], out="sale_id", start=top + 1
                )
                fact.write(batch_id, model.conform(with_ids, model.SALES_COLUMNS))
                ids.write(batch_id, with_ids.agg(F.coalesce(F.max("sale_id"), F.lit(top)).alias("last_id")))
            ledger.write(batch_id, record_of(fresh))
        finally:
            fresh.unpersist()

    run_stream(feed_stream(spark, source, max_files), process, f"{root}/checkpoint", "stream_feed_ingest")
    return model.conform(fact.read(), model.SALES_COLUMNS)


# ------------------------------------------------------------ feed KPIs
def stream_kpi_summary(
    spark: SparkSession, source: str, state_dir: str, products: DataFrame, day_first: bool = False, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Headline KPIs of the feed's sale lines, kept current batch by batch.

    State is one row per product code (revenue and lines), so it is bounded by
    the catalog, not by the stream.
    """
    root = state_dir.rstrip("/")
    ledger = _ledger(spark, root)
    state = VersionedTable(spark, f"{root}/per_product", "product_code string, revenue decimal(38,2), lines bigint")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_lines(batch, ledger, batch_id).persist()
        try:
            lines = transform.feed_sale_lines(fresh, products, day_first)
            delta = lines.groupBy("product_code").agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"))
            merged = (
                state.before(batch_id)
                .unionByName(delta)
                .groupBy("product_code")
                .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))
            )
            state.write(batch_id, merged)
            ledger.write(batch_id, record_of(fresh))
        finally:
            fresh.unpersist()

    run_stream(feed_stream(spark, source, max_files), process, f"{root}/checkpoint", "stream_kpi_summary")
    totals = state.latest().agg(
        F.sum("revenue").alias("r"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("total_transactions"),
        F.count_if(F.col("lines") > 0).cast("bigint").alias("active_products"),
    )
    return totals.select(
        as_double(F.col("r")).alias("total_revenue"),
        "total_transactions",
        F.when(F.col("total_transactions") > 0, div_round(F.col("r"), F.col("total_transactions")))
        .otherwise(F.lit(0.0))
        .alias("avg_transaction"),
        "active_products",
    )


def stream_hourly_revenue(
    spark: SparkSession,
    source: str,
    state_dir: str,
    products: DataFrame,
    lateness_days: int = 45,
    day_first: bool = False,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Revenue, units and lines per sale hour and product code, closing hours that can no longer change.

    A line counts only when it arrived at most ``lateness_days`` after its
    hour.  Once the stream's latest arrival is past an hour's deadline, that
    hour is final: it moves from the open state to the closed log, so the open
    state only holds hours still inside the lateness window.
    """
    root = state_dir.rstrip("/")
    ledger = _ledger(spark, root)
    schema = "hour_start timestamp_ntz, product_code string, units decimal(38,9), revenue decimal(38,2), lines bigint"
    open_hours = VersionedTable(spark, f"{root}/open", schema)
    clock = VersionedTable(spark, f"{root}/clock", "latest_arrival timestamp_ntz")
    closed = BatchLog(spark, f"{root}/closed", schema)
    lateness = F.make_dt_interval(F.lit(lateness_days))
    # Wall-clock arithmetic: truncating would give a timestamp in the session's zone.
    hour_start = F.col("sale_datetime") - F.make_dt_interval(
        mins=F.minute("sale_datetime"), secs=F.second("sale_datetime").cast("decimal(18,6)")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _new_lines(batch, ledger, batch_id).persist()
        try:
            lines = transform.feed_sale_lines(fresh, products, day_first).join(
                fresh.select(*LINE_KEYS, "arrived_at"), LINE_KEYS
            )
            on_time = lines.where(F.col("arrived_at") <= hour_start + lateness)
            delta = on_time.groupBy(hour_start.alias("hour_start"), "product_code").agg(
                F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines")
            )
            merged = (
                open_hours.before(batch_id)
                .unionByName(delta)
                .groupBy("hour_start", "product_code")
                .agg(
                    F.sum("units").cast("decimal(38,9)").alias("units"),
                    F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                    F.sum("lines").cast("bigint").alias("lines"),
                )
            )
            now = (
                clock.before(batch_id)
                .unionByName(fresh.agg(F.max("arrived_at").alias("latest_arrival")))
                .agg(F.max("latest_arrival").alias("latest_arrival"))
            ).persist()
            deadline = F.col("hour_start") + lateness
            latest = now.scalar()
            closed.write(batch_id, merged.where(deadline < latest))
            open_hours.write(batch_id, merged.where(~(deadline < latest) | latest.isNull()))
            clock.write(batch_id, now)
            now.unpersist()
            ledger.write(batch_id, record_of(fresh))
        finally:
            fresh.unpersist()

    run_stream(feed_stream(spark, source, max_files), process, f"{root}/checkpoint", "stream_hourly_revenue")
    # A file that lands out of order can reopen a closed hour; its parts are added up here.
    return (
        closed.read()
        .unionByName(open_hours.latest())
        .groupBy("hour_start", "product_code")
        .agg(
            F.sum("units").cast("decimal(38,9)").alias("units"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


# ------------------------------------------------------------ fact streams
def stream_customer_activity(spark: SparkSession, source: str, state_dir: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Per customer: lines, revenue and latest sale time, kept by Spark's streaming aggregation state.

    The aggregation's state lives in the checkpoint's state store, so a
    restart resumes it.  A batch writes only the customers it changed; a customer's current row
    is the one that counts the most lines.
    """
    root = state_dir.rstrip("/")
    changes = BatchLog(spark, f"{root}/changes", "customer_id bigint, lines bigint, revenue decimal(38,2), last_sale timestamp_ntz")
    agg = fact_stream(spark, source, max_files).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.max("sale_datetime").alias("last_sale")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch_id, batch)

    query = (
        agg.writeStream.queryName("stream_customer_activity")
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = changes.read().groupBy("customer_id").agg(F.max_by(F.struct("lines", "revenue", "last_sale"), "lines").alias("now"))
    return latest.select("customer_id", "now.lines", as_double(F.col("now.revenue")).alias("revenue"), "now.last_sale")


def stream_monthly_revenue(
    spark: SparkSession, source: str, state_dir: str, delay_days: int = 30, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Monthly revenue over a fact stream in sale_id order, dropping rows too far behind the stream.

    A row is dropped when its time is more than ``delay_days`` before the
    latest time among rows with a smaller sale_id.  The latest time carries
    over between batches as one value; within a batch it is a running maximum
    computed over range partitions of sale_id, never in one task.
    """
    root = state_dir.rstrip("/")
    monthly = VersionedTable(spark, f"{root}/monthly", "month string, revenue decimal(38,2), lines bigint, dropped bigint")
    clock = VersionedTable(spark, f"{root}/clock", "latest timestamp_ntz")
    delay = F.make_dt_interval(F.lit(delay_days))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("sale_id", "sale_datetime", "revenue").persist()
        try:
            carried = clock.before(batch_id).agg(F.max("latest").alias("latest")).scalar()
            with temporary_tables(spark):
                judged = running_max_before(rows, "sale_id", "sale_datetime").withColumn(
                    "latest", F.greatest(F.col("before"), carried)
                )
                dropped = F.col("latest").isNotNull() & (F.col("sale_datetime") < F.col("latest") - delay)
                delta = judged.groupBy(year_month(F.col("sale_datetime")).alias("month")).agg(
                    F.sum(F.when(~dropped, F.col("revenue"))).alias("revenue"),
                    F.count_if(~dropped).alias("lines"),
                    F.count_if(dropped).alias("dropped"),
                )
                merged = (
                    monthly.before(batch_id)
                    .unionByName(delta)
                    .groupBy("month")
                    .agg(
                        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                        F.sum("lines").cast("bigint").alias("lines"),
                        F.sum("dropped").cast("bigint").alias("dropped"),
                    )
                )
                monthly.write(batch_id, merged)
            clock.write(
                batch_id,
                clock.before(batch_id).unionByName(rows.agg(F.max("sale_datetime").alias("latest"))).agg(F.max("latest").alias("latest")),
            )
        finally:
            rows.unpersist()

    run_stream(fact_stream(spark, source, max_files), process, f"{root}/checkpoint", "stream_monthly_revenue")
    return monthly.latest().where(F.col("lines") > 0).select(
        "month", as_double(F.col("revenue")).alias("revenue"), "lines", "dropped"
    )
