"""Monthly sales after every kind of change of the fact, against a full count, and changes between versions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dispensary import model
from dispensary.plans import loads, versions
from dispensary.sources.feed import FEED_CODES, FEED_COLUMNS
from tests.helpers import sale, star_of, ts

SALES = [
    sale(1, "2024-01-05 10:00", 1, 1, "1"), sale(2, "2024-02-05 10:00", 1, 1, "2"), sale(2, "2024-02-05 10:00", 1, 1, "2"),
    sale(3, "2024-02-05 10:00", 2, 1, None, quantity=None), sale(4, "2024-02-29 23:00", 1, 2, "4"), sale(5, "2024-03-01 00:00", 2, 1, "-3"),
]


def feed_of(spark, *lines):
    rows = [("f", n, ts("2024-04-01"), when, *(["2"] + ["0"] * (len(FEED_CODES) - 1)), 2024, 3, 8, "Friday") for n, when in lines]
    return spark.createDataFrame(rows, model.ddl(FEED_COLUMNS))


def test_changes_between_versions(spark):
    row = dict(zip([c for c, _ in model.SALES_COLUMNS], SALES[0]))
    moved = tuple({**row, "year": 2023, "revenue": Decimal(9)}.values())
    old, new = star_of(spark, SALES).sales, star_of(spark, [moved, SALES[1], *SALES[3:5], sale(7, "2024-02-05 10:00", 1, 1, None)]).sales
    parts = [F.col("year"), F.col("month")]
    got = sorted(tuple(r) for r in versions.table_changes(old, new, "sale_id", parts).collect())
    assert got == [(1, "changed", "revenue,year"), (5, "removed", None), (7, "added", None)]
    assert versions.table_changes(old, old.orderBy("revenue"), "sale_id", parts).count() == 0
    assert versions.table_changes(old.limit(0), old, "sale_id", parts).where("change = 'added'").count() == 5
