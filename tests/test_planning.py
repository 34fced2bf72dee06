"""Planning tables and warehouse upkeep against figures worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dispensary.plans import planning
from dispensary.sources.tables import read_star
from tests.conftest import data_root
from tests.helpers import sale, star_of


def test_cube_totals(spark):
    star = star_of(spark, [
        sale(1, "2024-01-05 10:00", 1, 1, "10"),
        sale(1, "2024-01-05 10:00", 1, 1, "10"),  # loaded twice: one transaction, revenue counts
        sale(2, "2024-02-05 10:00", 4, 1, "20"),
        sale(3, "2024-02-06 10:00", 4, 2, None),
        sale(4, "2024-02-06 10:00", 4, 9, "80"),  # unknown customer
    ])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in planning.sales_cube(star).collect()}
    assert got[None, None, None, None] == (3, 2, Decimal(4), Decimal(40))
    assert got[None, "North", None, None] == (2, 1, Decimal(3), Decimal(40))
    assert got["2024-02", None, "Mental Health", None] == (2, 2, Decimal(2), Decimal(20))
    assert got["2024-02", "South", "Mental Health", "Retail Pharmacy"] == (1, 1, Decimal(1), None)
    # Three full combinations, each seen from 16 sides, some of which they share.
    sides = {tuple(v if keep >> i & 1 else None for i, v in enumerate(row)) for keep in range(16) for row in [
        ("2024-01", "North", "Pain Relief", "Hospital"),
        ("2024-02", "North", "Mental Health", "Hospital"),
        ("2024-02", "South", "Mental Health", "Retail Pharmacy"),
    ]}
    assert set(got) == sides


def test_retention_has_months_without_buyers(spark):
    star = star_of(spark, [
        sale(1, "2024-01-31 23:00", 1, 1, "1"), sale(2, "2024-01-01 00:00", 1, 2, "1"),
        sale(3, "2024-01-02 00:00", 1, 3, "1"), sale(4, "2024-03-01 00:00", 1, 1, None),
        sale(5, "2024-03-01 00:00", 1, 4, "1"),
    ])
    got = sorted(tuple(r) for r in planning.customer_cohort_retention(star.sales).collect())
    assert got == [("2024-01", 0, 3, 3, 100.0), ("2024-01", 1, 3, 0, 0.0), ("2024-01", 2, 3, 1, 33.33), ("2024-03", 0, 1, 1, 100.0)]


def test_forecast_rests_on_earlier_sales(spark):
    # One unit every Monday of 2024 and a return that outweighs all other sales of product 2.
    mondays = [dt.datetime(2024, 1, 1) + dt.timedelta(weeks=w) for w in range(30)]
    rows = [sale(i, t.isoformat(), 1, 1, "1") for i, t in enumerate(mondays)] + [sale(99, mondays[-6].isoformat(), 2, 1, "-9", -9)]
    out = {(r.product_id, r.day): r for r in planning.demand_forecast(star_of(spark, rows).sales).collect()}
    last = mondays[-1].date()
    assert len(out) == 2 * 56 and {d for _, d in out} == {last + dt.timedelta(days=k) for k in range(-27, 29)}
    monday, tuesday = out[1, last + dt.timedelta(7)], out[1, last + dt.timedelta(8)]
    assert monday.actual_units is None and out[1, last].actual_units == 1 and out[2, last].actual_units == 0
    assert (monday.forecast_units, tuesday.forecast_units) == pytest.approx((4 / 7, 1 / 14))
    assert all(r.forecast_units == 0 for (p, _), r in out.items() if p == 2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_period(spark, folder):
    sales = read_star(spark, os.path.join(data_root(), folder)).sales
    past = planning.demand_forecast(sales).where("actual_units IS NOT NULL")
    earlier = sales.groupBy("product_id", F.date_add(F.to_date("sale_datetime"), 28).alias("day")).agg(F.sum("quantity").alias("u"))
    wrong = lambda guess: F.sum(F.pow(F.coalesce(guess, F.lit(0)).cast("double") - F.col("actual_units").cast("double"), F.lit(2)))
    ours, naive = past.join(earlier, ["product_id", "day"], "left").agg(wrong(F.col("forecast_units")), wrong(F.col("u"))).first()
    assert ours < 0.8 * naive


def test_supplier_shares(spark):
    day = lambda d: d and dt.datetime(2024, 1, d)
    lines = spark.createDataFrame(
        [(1, 1, day(3)), (1, 1, day(2)), (1, 2, None), (2, 2, day(1)), (3, 1, day(1)), (1, 3, day(1)), (None, 1, day(1))],
        "l_partkey bigint, l_suppkey bigint, l_shipdate timestamp_ntz",
    )
    parts = spark.createDataFrame([(1,), (2,)], "p_partkey bigint")
    suppliers = spark.createDataFrame([(1, "A"), (2, None)], "s_suppkey bigint, s_name string")
    got = sorted(tuple(r) for r in planning.product_suppliers(lines, parts, suppliers).collect())
    date = lambda d: dt.date(2024, 1, d)
    assert got == [
        (1, 1, "A", 2, date(2), date(3), 66.67, 2), (1, 2, None, 1, None, None, 33.33, 2), (2, 2, None, 1, date(1), date(1), 100.0, 1),
    ]
