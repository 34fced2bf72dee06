"""The command-line runner runs a named job and writes its result."""

from __future__ import annotations

import tempfile

from dispensary.__main__ import _job_names, main


def test_runner_writes_job_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-") + "/kpis"
    assert "kpi_summary" in _job_names() and "stream_feed_ingest" in _job_names()
    assert main(["kpi_summary", sf0001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.total_transactions > 0 and row.active_products > 0
