"""Streams give the same final rows as one batch, also across stops, restarts and a failed batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dispensary.plans import feed_reports
from dispensary.sources.tables import read_star
from dispensary.streaming import jobs as streams
from dispensary.streaming.state import BatchLog
from tests.oracle import assert_same, duck


def _land(df, folder: str, keys: list[str], parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files ordered by ``keys``; return the file paths in landing order."""
    staging = tempfile.mkdtemp(prefix="run-")
    df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    assert len(files) == parts
    landed = []
    for i, name in enumerate(files):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        _copy(os.path.join(staging, name), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        landed.append(target)
    return landed


def _copy(src: str, dst: str) -> None:
    with open(src, "rb") as a, open(dst, "wb") as b:
        b.write(a.read())


def _release(files, folder, upto):
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            _copy(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_feed_ingest_survives_restart_and_failed_batch(spark, sf0001, monkeypatch):
    star = read_star(spark, sf0001)
    feed = spark.read.parquet(f"{sf0001}/hourly_feed.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    hold = tempfile.mkdtemp(prefix="run-")
    files = _land(feed, hold, ["arrived_at", "feed_file", "line_no"], 4)
    state = tempfile.mkdtemp(prefix="run-") + "/ingest"

    _release(files, folder, 2)
    streams.stream_feed_ingest(spark, folder, state, star.products, star.customers)

    # The next batch fails after writing its fact rows but before recording its lines.
    original = BatchLog.write
    calls = {"n": 0}

    def failing(self, batch_id, df):
        if self.root.endswith("/ledger") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated executor loss")
        return original(self, batch_id, df)

    monkeypatch.setattr(BatchLog, "write", failing)
    _release(files, folder, 4)
    with pytest.raises(Exception):
        streams.stream_feed_ingest(spark, folder, state, star.products, star.customers)
    monkeypatch.setattr(BatchLog, "write", original)
    got = streams.stream_feed_ingest(spark, folder, state, star.products, star.customers)

    from dispensary.operators import transform

    want = transform.feed_sale_lines(feed, star.products)
    cols = ["sale_datetime", "product_id", "quantity", "revenue", "year", "month", "hour", "weekday"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
    assert got.select("sale_id").distinct().count() == got.count()
    assert got.join(star.customers, "customer_id", "left_anti").count() == 0


def test_feed_kpis_and_hours_across_restart(spark, sf0001):
    star = read_star(spark, sf0001)
    feed = spark.read.parquet(f"{sf0001}/hourly_feed.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    hold = tempfile.mkdtemp(prefix="run-")
    files = _land(feed, hold, ["arrived_at", "feed_file", "line_no"], 4)
    kpi_state = tempfile.mkdtemp(prefix="run-") + "/kpi"
    hour_state = tempfile.mkdtemp(prefix="run-") + "/hours"
    _release(files, folder, 2)
    streams.stream_kpi_summary(spark, folder, kpi_state, star.products)
    streams.stream_hourly_revenue(spark, folder, hour_state, star.products)
    _release(files, folder, 4)
    kpis = streams.stream_kpi_summary(spark, folder, kpi_state, star.products)
    hours = streams.stream_hourly_revenue(spark, folder, hour_state, star.products)
    con = duck(sf0001)
    assert_same(kpis, con, feed_reports.STREAM_KPI_SUMMARY_SQL)
    assert_same(hours, con, feed_reports.STREAM_HOURLY_REVENUE_SQL)


def test_fact_streams_across_restart(spark, sf0001):
    sales = spark.read.parquet(f"{sf0001}/sales_fact.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    hold = tempfile.mkdtemp(prefix="run-")
    files = _land(sales, hold, ["sale_id"], 4)
    monthly_state = tempfile.mkdtemp(prefix="run-") + "/monthly"
    activity_state = tempfile.mkdtemp(prefix="run-") + "/activity"
    _release(files, folder, 1)
    streams.stream_monthly_revenue(spark, folder, monthly_state)
    streams.stream_customer_activity(spark, folder, activity_state)
    _release(files, folder, 4)
    monthly = streams.stream_monthly_revenue(spark, folder, monthly_state)
    activity = streams.stream_customer_activity(spark, folder, activity_state)
    con = duck(sf0001)
    assert_same(monthly, con, feed_reports.STREAM_MONTHLY_REVENUE_SQL)
    assert_same(activity, con, feed_reports.STREAM_CUSTOMER_ACTIVITY_SQL)
    assert monthly.agg(F.sum("dropped")).first()[0] > 0
