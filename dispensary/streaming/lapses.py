"""Alerts for customers who stop buying, from a stream of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.streaming.jobs import FILES_PER_BATCH, fact_stream
from dispensary.streaming.state import BatchLog, VersionedTable, run_stream

STATE = "customer_id bigint, last_sale timestamp_ntz, revenue decimal(38,2), due timestamp_ntz"
ALERTS = "customer_id bigint, last_sale timestamp_ntz, alert_at timestamp_ntz, revenue decimal(38,2)"


def stream_lapse_alerts(
    spark: SparkSession, source: str, state_dir: str, days: int = 90, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """One alert for each time a customer goes ``days`` days without buying; returns all alerts so far.

    Files must land in the order of their sale times.  The state has one row a customer: its last sale,
    its revenue until then, and when the alert is ``due``, which is NULL once it was given.  The latest
    sale of anyone is the clock: whoever is due before it gets the alert in that batch, without waiting for a
    sale of their own.  Alerts are stored by batch, so a batch that runs again after a failure
    replaces its own.

    A sale exactly on the due time is in time.  Sales older than the customer's last one count towards its revenue
    from then on.  Sales without a customer are left out.
    """
    root = state_dir.rstrip("/")
    customers, alerts = VersionedTable(spark, f"{root}/customers", STATE), BatchLog(spark, f"{root}/alerts", ALERTS)
    clock = VersionedTable(spark, f"{root}/clock", "latest timestamp_ntz")
    wait = F.make_dt_interval(F.lit(days))

    def process(batch: DataFrame, batch_id: int) -> None:
        # One row a customer and time: a busy customer's lines are added up before they meet.
        hours = batch.where("customer_id IS NOT NULL").groupBy("customer_id", F.col("sale_datetime").alias("last_sale")).agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"), (F.max("sale_datetime") + wait).alias("due")
        )
        now = clock.before(batch_id).unionByName(batch.agg(F.max("sale_datetime").alias("latest"))).agg(F.max("latest").alias("latest")).first()[0]
        own = Window.partitionBy("customer_id").orderBy("last_sale")
        so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stored = customers.before(batch_id).withColumn("stored", F.lit(True))
        known = stored.unionByName(hours.withColumn("stored", F.lit(False))).groupBy("customer_id", "last_sale").agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.max("stored").alias("stored"),
            # Known sales keep an alert that was given as given.
            F.when(F.count("due") == F.count(F.lit(1)), F.max("due")).alias("due"),
        )
        timeline = known.select(
            "customer_id", "last_sale", F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("revenue"), "due",
            F.lead("last_sale").over(own).alias("next"),
            F.max("stored").over(own.rowsBetween(1, Window.unboundedFollowing)).alias("late"),
        ).persist()
        try:
            # Until the customer's next sale, or for the last one until now.
            lapsed = F.coalesce((F.col("due") < F.coalesce("next", F.lit(now))) & ~F.coalesce("late", F.lit(False)), F.lit(False))
            alerts.write(batch_id, timeline.where(lapsed).select("customer_id", "last_sale", F.col("due").alias("alert_at"), "revenue"))
            last = timeline.where("next IS NULL")
            customers.write(batch_id, last.select("customer_id", "last_sale", "revenue", F.when(~lapsed, F.col("due")).alias("due")))
            clock.write(batch_id, spark.createDataFrame([(now,)], "latest timestamp_ntz"))
        finally:
            timeline.unpersist()

    run_stream(fact_stream(spark, source, max_files), process, f"{root}/checkpoint", "stream_lapse_alerts")
    return alerts.read()
