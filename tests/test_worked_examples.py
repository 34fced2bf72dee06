"""Reports over a handful of rows, with every result worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from dispensary import model
from dispensary.operators.history import customer_history, region_revenue_point_in_time
from dispensary.operators.quality import feed_delivery_audit
from dispensary.plans.insights import calendar_dimension, pair_basket_share
from dispensary.plans.reports import category_yoy_growth
from dispensary.sources.feed import FEED_COLUMNS
from dispensary.streaming.jobs import stream_hourly_revenue
from tests.helpers import sale, star_of, ts


@pytest.fixture(scope="module")
def star(spark):
    return star_of(
        spark,
        [
            sale(1, "2022-12-31 10:00", 1, 1, 100),
            sale(2, "2022-12-31 15:00", 2, 1, 50),
            sale(3, "2023-01-02 09:00", 1, 1, 30),
            sale(4, "2023-01-02 09:30", 1, 2, 20),
            sale(5, "2023-01-02 18:00", 4, 2, 10),
        ],
    )


@pytest.fixture(scope="module")
def updates(spark):
    moved = (2, 1, ts("2023-01-02 09:00"), None, None, 2)
    rows = [(1, 1, ts("2023-01-01"), "Hospital A2", None, None), moved, moved, (3, 99, ts("2023-01-01"), "Unknown", None, 1)]
    return spark.createDataFrame(rows, model.ddl(model.CUSTOMER_UPDATES_COLUMNS))


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def feed(spark, lines):
    """Feed lines (file, line, arrival, datum, units of the first code)."""
    full = [(f, n, ts(arrived), datum, units, *[None] * 7, None, None, None, None) for f, n, arrived, datum, units in lines]
    return spark.createDataFrame(full, model.ddl(FEED_COLUMNS))


def test_category_growth_by_year(star):
    assert rows_of(category_yoy_growth(star)) == [
        ("Mental Health", "2023", 10.0, None, None),
        ("Pain Relief", "2022", 150.0, None, None),
        ("Pain Relief", "2023", 50.0, 150.0, -66.67),
    ]


def test_baskets_that_hold_a_pair(star):
    assert rows_of(pair_basket_share(star)) == [(1, 2, 1, 33.33), (1, 4, 1, 33.33)]


def test_calendar_has_days_without_sales(star):
    assert rows_of(calendar_dimension(star.sales)) == [
        (dt.date(2022, 12, 31), 2022, 4, 12, 31, "Saturday", True, True),
        (dt.date(2023, 1, 1), 2023, 1, 1, 1, "Sunday", True, False),
        (dt.date(2023, 1, 2), 2023, 1, 1, 2, "Monday", False, True),
    ]


def test_versions_of_a_customer(star, updates):
    got = [r for r in rows_of(customer_history(star.customers, updates)) if r[0] == 1]
    assert got == [
        (1, 1, None, ts("2023-01-01"), "Hospital A", "Hospital", 1),
        (1, 2, ts("2023-01-01"), ts("2023-01-02 09:00"), "Hospital A2", "Hospital", 1),
        (1, 3, ts("2023-01-02 09:00"), None, "Hospital A2", "Hospital", 2),
    ]
    assert customer_history(star.customers, updates).count() == 5


def test_a_sale_counts_for_the_region_at_its_time(star, updates):
    got = region_revenue_point_in_time(star.sales, star.customers, updates, star.regions)
    assert rows_of(got) == [("North", 150.0, 2), ("South", 60.0, 3)]


def test_deliveries_of_a_file(spark):
    lines = [("a.csv", n, arrived, f"1/1/2023 {8 + n}:00", "1") for n in (0, 1) for arrived in ("2023-01-03", "2023-01-05")]
    assert rows_of(feed_delivery_audit(feed(spark, lines))) == [
        ("a.csv", 2, 2, 4, ts("2023-01-03"), ts("2023-01-05"), ts("2023-01-01 09:00"), 1)
    ]


def test_hours_of_files_that_land_out_of_order(spark, star, tmp_path):
    """The newest file lands first, so every older hour is closed already when its lines come."""
    landed = [
        ("d.csv", 0, "2023-01-05 10:00", "1/5/2023 8:30", "2"),
        ("a.csv", 0, "2023-01-02 09:00", "1/2/2023 8:15", "1"),
        ("b.csv", 0, "2023-01-02 09:30", "1/2/2023 8:45", "3"),
        ("c.csv", 0, "2023-01-04 00:00", "1/2/2023 8:00", "7"),  # more than a day late
        ("a.csv", 0, "2023-01-02 12:00", "1/2/2023 8:15", "1"),  # delivered again
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for k, line in enumerate(landed):
            feed(spark, [line]).coalesce(1).write.parquet(f"{tmp_path}/landing/{k}")
        got = stream_hourly_revenue(spark, f"{tmp_path}/landing/*", f"{tmp_path}/state", star.products, lateness_days=1, max_files=1)
        found = [(r.hour_start, r.product_code, int(r.units), float(r.revenue), r.lines) for r in got.orderBy("hour_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [(ts("2023-01-02 08:00"), "M01AB", 4, 50.0, 2), (ts("2023-01-05 08:00"), "M01AB", 2, 25.0, 1)]
