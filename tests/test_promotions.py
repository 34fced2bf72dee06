"""Campaign reports against figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dispensary.plans.insights import promotion_overlap_report, promotion_sales_lift

from tests.helpers import sale, star_of

SALES = [
    sale(1, "2024-01-02 10:00", 1, 1, "8"),  # before the campaigns
    sale(2, "2024-01-05 10:00", 1, 1, "10"),  # North
    sale(3, "2024-01-05 11:00", 1, 2, "20"),  # South
    sale(4, "2024-01-06 10:00", 1, 9, "40"),  # a customer without a region
    sale(5, "2024-01-09 10:00", 1, 1, "80"),
    sale(5, "2024-01-09 10:00", 1, 1, "80"),  # loaded twice
    sale(6, "2024-01-09 10:00", 1, 1, None),
    sale(7, "2024-01-05 10:00", 2, 1, "160"),
]


def campaigns(spark, *rows):
    day = lambda d: d and dt.date(2024, 1, d)
    data = [(i, p, r, day(a), day(b), Decimal(10)) for i, p, r, a, b in rows]
    schema = "promo_id bigint, product_id bigint, region_id bigint, starts_on date, ends_on date, discount_pct decimal(5,2)"
    return spark.createDataFrame(data, schema)


def test_overlaps(spark):
    booked = campaigns(
        spark,
        (1, 1, None, 5, 6), (2, 1, 1, 5, None), (3, 1, 2, 6, 7), (4, 1, None, 9, None),
        (5, 1, None, 8, 5),  # ends before it starts
        (6, 2, None, 5, 5), (7, 2, None, 6, 6),  # one after the other
    )
    got = promotion_overlap_report(booked, star_of(spark, SALES)).orderBy("promo_a", "promo_b").collect()
    day, contested = (lambda d: dt.date(2024, 1, d)), Decimal(170)
    assert [tuple(r) for r in got] == [
        (1, 1, 2, day(5), day(6), Decimal(10), contested),
        (1, 1, 3, day(6), day(6), Decimal(0), contested),
        (1, 2, 3, day(6), day(7), Decimal(0), contested),
        (1, 2, 4, day(9), None, Decimal(160), contested),
    ]


def test_lift(spark):
    booked = campaigns(spark, (1, 1, None, 5, 7), (2, 1, 1, 5, 7), (3, 1, None, 8, 5), (4, 3, None, 1, 2))
    got = {r.promo_id: tuple(r)[1:] for r in promotion_sales_lift(booked, star_of(spark, SALES)).collect()}
    assert got == {1: (3, 70.0, 8.0, 775.0), 2: (3, 10.0, 8.0, 25.0), 3: (0, None, None, None), 4: (2, 0.0, 0.0, None)}
