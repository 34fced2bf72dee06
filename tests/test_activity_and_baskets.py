"""Active customers, unusual hours, product sets and groups, revenue drivers and purchase forecasts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dispensary.plans import activity, baskets, planning
from dispensary.sources.tables import read_star
from tests.conftest import data_root
from tests.helpers import sale, star_of, ts


def sales_of(spark, rows):
    return star_of(spark, rows).sales


def test_active_customers_stay_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.1")
    sales = read_star(spark, folder).sales.where("year = 2024")
    bought = defaultdict(set)
    for day, customer in sales.select(F.to_date("sale_datetime"), "customer_id").distinct().collect():
        bought[day].add(customer)
    daily = activity.daily_customers(sales).checkpoint()
    got = {(r.day, r.days): r.customers for r in activity.rolling_active_customers(daily).collect()}
    first, last = min(bought), max(bought)
    assert len(got) == 3 * ((last - first).days + 1)
    for (day, days), estimate in got.items():
        if day.day == 1 or days == 7:
            exact = len(set().union(*(bought[day - dt.timedelta(k)] for k in range(days) if day - dt.timedelta(k) in bought)))
            assert abs(estimate - exact) <= -(-exact // 20)
    assert activity.customers_between(daily, "1999-01-01", "1999-12-31").first()[0] == 0


def test_days_without_sales_are_listed(spark):
    daily = activity.daily_customers(sales_of(spark, [sale(1, "2024-01-01 10:00", 1, 1, "1"), sale(2, "2024-01-11 10:00", 1, 2, "1")]))
    got = {(r.day.day, r.days): r.customers for r in activity.rolling_active_customers(daily, (1, 3, 7, 11)).collect()}
    assert [got[d, 3] for d in (1, 3, 4, 11)] == [1, 1, 0, 1] and got[8, 7] == 0 and got[7, 7] == 1 and got[11, 11] == 2 and got[2, 1] == 0
    assert activity.rolling_active_customers(activity.daily_customers(sales_of(spark, []))).count() == 0


def test_unusual_hours(spark):
    """Ten Mondays at 9: usually 100 to 104, once 300, and once nothing at all."""
    start = ts("2024-01-01 09:10")
    revenue = [100, 101, 102, 103, 104, 100, 102, 300, None, 104]
    rows = [sale(i, (start + dt.timedelta(weeks=i)).isoformat(), 1, 1, r) for i, r in enumerate(revenue)]
    got = sorted(tuple(r) for r in activity.unusual_sales_hours(sales_of(spark, rows)).collect())
    assert got == [
        (ts("2024-02-19 09:00"), Decimal(300), Decimal(102), Decimal(2)), (ts("2024-02-26 09:00"), Decimal(0), Decimal(102), Decimal(2)),
    ]


def test_product_sets_equal_brute_force(spark):
    rng = random.Random(2)
    rows, held = [], defaultdict(set)
    for i in range(260):
        customer, day = rng.randint(1, 25), rng.randint(1, 9)
        for product in rng.sample(range(1, 12), rng.choice([1, 2, 4, 6])):
            rows.append(sale(i, f"2024-01-0{day} 10:00", product, customer, None))
            held[customer, day].add(product)
    rows += rows[:50]
    buyers, days = defaultdict(set), defaultdict(int)
    for (customer, _), products in held.items():
        for size in range(3, len(products) + 1):
            for chosen in combinations(sorted(products), size):
                buyers[chosen].add(customer)
                days[chosen] += 1
    want = {(",".join(map(str, c)), len(c), len(b), days[c]) for c, b in buyers.items() if len(b) >= 5}
    got = [tuple(r) for r in baskets.frequent_product_sets(sales_of(spark, rows), share="0.17").collect()]
    assert set(got) == want and len(got) == len(want) and max(r[1] for r in got) > 3
    assert baskets.frequent_product_sets(sales_of(spark, [])).count() == 0


def test_planted_groups_are_found(spark):
    rng = random.Random(4)
    planted = [[1, 4, 7, 9], [2, 3, 5], [6, 8, 10, 11]]
    rows = []
    for i in range(900):
        own = rng.choice(planted)
        for product in rng.sample(own, 2) + ([rng.randint(1, 11)] if rng.random() < 0.2 else []):
            rows.append(sale(i, f"2024-01-{1 + i % 28:02d} 10:00", product, 100 + i // 28, "1"))
    rows.append(sale(5000, "2024-01-01 10:00", 77, 1, "1"))
    runs = [sorted(tuple(r) for r in baskets.product_groups(sales_of(spark, r)).collect()) for r in (rows, rows[::-1])]
    assert runs[0] == runs[1] == sorted((p, min(g), len(g)) for g in [*planted, [77]] for p in g)


def test_revenue_drivers_add_up(spark):
    rows = [
        sale(1, "2022-05-01 10:00", 1, 1, "100", "10"), sale(2, "2022-05-01 10:00", 2, 1, "50", "10"),
        sale(3, "2023-05-01 10:00", 1, 1, "240", "20"), sale(4, "2023-05-01 10:00", 3, 1, "30", "10"),
        sale(5, "2023-05-01 10:00", 3, 1, None, "10"), sale(6, "2025-05-01 10:00", 1, 1, "1", "1"),
    ]
    got = sorted(tuple(map(lambda v: v if isinstance(v, int) else float(v), r)) for r in planning.revenue_change_drivers(sales_of(spark, rows)).collect())
    # All units grew by half. Product 1 sold twice as many, each 2 dearer; 2 was dropped; 3 is new.
    assert got == [(2023, 1, 140.0, 50.0, 40.0, 50.0), (2023, 2, -50.0, 25.0, 0.0, -75.0), (2023, 3, 30.0, 0.0, 0.0, 30.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_purchase_forecast(spark, folder):
    star = read_star(spark, os.path.join(data_root(), folder))
    rows = planning.repeat_purchase_forecast(star.sales, star.customers).collect()
    latest = star.sales.agg(F.max(F.to_date("sale_datetime"))).first()[0]
    past = [r for r in rows if r.period_start == latest - dt.timedelta(27)]
    assert {r.period_start for r in rows if r.bought is None} == {latest + dt.timedelta(1)} and len({(r.period_start, r.customer_id) for r in rows}) == len(rows)
    p = sum(r.bought for r in past) / len(past)
    assert len(past) >= 100 and sum((r.buy_probability - r.bought) ** 2 for r in past) / len(past) <= 0.9 * p * (1 - p)
    # The last period's sales don't enter its own forecast.
    fewer = star.sales.where((F.to_date("sale_datetime") < F.lit(past[0].period_start)) | (F.to_date("sale_datetime") == F.lit(latest)))
    again = planning.repeat_purchase_forecast(fewer.repartition(5), star.customers).collect()
    old = {r.customer_id: r.buy_probability for r in past}
    assert old == {r.customer_id: r.buy_probability for r in again if r.period_start == past[0].period_start}
