"""Edge cases of the reports, each on a few rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dispensary.plans import dashboard, insights, reports
from tests.helpers import sale, star_of


def test_monthly_revenue_keeps_years_apart(spark):
    star = star_of(spark, [sale(1, "2014-01-05 10:00", 1, 1, 10), sale(2, "2015-01-05 10:00", 1, 1, 20)])
    rows = dashboard.monthly_revenue(star).collect()
    assert [(r.month, r.revenue) for r in rows] == [("2014-01", 10.0), ("2015-01", 20.0)]


def test_trailing_revenue_bound_is_midnight_of_shifted_date(spark):
    star = star_of(
        spark,
        [
            sale(1, "2014-03-14 23:00", 1, 1, 1),
            sale(2, "2014-03-15 00:00", 1, 1, 2),
            sale(3, "2015-04-01 00:00", 1, 1, 4),
        ],
    )
    rows = reports.trailing_monthly_revenue(star, as_of="2015-03-15").collect()
    assert [(r.month, r.monthly_revenue) for r in rows] == [("2014-03", 2.0), ("2015-04", 4.0)]


def test_declining_products_needs_both_periods(spark):
    star = star_of(
        spark,
        [
            sale(1, "2014-08-01 10:00", 1, 1, 100),
            sale(2, "2014-11-01 10:00", 1, 1, 60),
            sale(3, "2014-08-01 10:00", 2, 1, 100),
            sale(4, "2014-11-01 10:00", 2, 1, 100),
            sale(5, "2014-08-01 10:00", 3, 1, 100),
        ],
    )
    rows = reports.declining_products(star, "2014-07-01", "2014-10-01").collect()
    assert [(r.product_id, r.change_pct) for r in rows] == [(1, -40.0)]


def test_cross_sell_counts_pairs_of_lines(spark):
    lines = [sale(i, "2014-05-01 10:00", 1, 1, 1) for i in range(1, 3)]
    lines += [sale(i, "2014-05-01 11:00", 2, 1, 1) for i in range(3, 6)]
    star = star_of(spark, lines)
    assert [(r.product_a, r.product_b, r.co_occurrence) for r in reports.cross_sell_pairs(star, min_count=5).collect()] == [
        ("Alpha", "Beta", 6)
    ]
    assert reports.cross_sell_pairs(star, min_count=6).count() == 0


def _pareto(spark, revenues):
    customers = [(i, f"C{i}", "Hospital", 1) for i in range(1, len(revenues) + 1)]
    lines = [sale(i, "2014-05-01 10:00", 1, i, r) for i, r in enumerate(revenues, start=1)]
    return reports.pareto_customers(star_of(spark, lines, customers=customers)).collect()


def test_pareto_keeps_customers_within_share(spark):
    assert [(r.revenue, r.cumulative_pct) for r in _pareto(spark, [50, 30, 20])] == [(50.0, 50.0), (30.0, 80.0)]


def test_pareto_tied_customers_fail_together(spark):
    assert [r.revenue for r in _pareto(spark, [50, 20, 20, 10])] == [50.0]


def test_pareto_empty_when_leader_exceeds_share(spark):
    assert _pareto(spark, [90, 10]) == []


def test_mean_of_line_revenue_rounds_half_away_from_zero(spark):
    star = star_of(spark, [sale(1, "2014-05-01 10:00", 1, 1, "1.00"), sale(2, "2014-05-01 11:00", 1, 1, "1.01")])
    assert reports.top_products(star).first().avg_transaction_value == 1.01


def test_top_products_per_region_breaks_ties_by_id(spark):
    products = [(i, f"P{i}", f"Product {i}", "Pain Relief", None, Decimal(1)) for i in range(1, 5)]
    lines = [sale(i, "2014-05-01 10:00", i, 1, 10) for i in range(1, 5)]
    rows = reports.top_products_per_region(star_of(spark, lines, products=products)).collect()
    assert [(r.rank, r.product_name) for r in rows] == [(1, "Product 1"), (2, "Product 2"), (3, "Product 3")]


def test_month_over_month_skips_missing_months_and_zero_base(spark):
    star = star_of(
        spark,
        [
            sale(1, "2014-01-10 10:00", 1, 1, 100),
            sale(2, "2014-03-10 10:00", 1, 1, 150),
            sale(3, "2014-04-10 10:00", 1, 1, 0),
            sale(4, "2014-05-10 10:00", 1, 1, 10),
        ],
    )
    assert [r.growth_pct for r in reports.month_over_month_growth(star).collect()] == [None, 50.0, -100.0, None]


def test_kpis_of_no_sales(spark):
    star = star_of(spark, [])
    row = dashboard.kpi_summary(star).first()
    assert (row.total_revenue, row.total_transactions, row.avg_transaction, row.active_products) == (None, 0, 0.0, 0)


def test_segment_thresholds_are_strict(spark):
    customers = [(1, "A", "Hospital", 1), (2, "B", "Hospital", 1), (3, "C", "Hospital", 1)]
    lines = [sale(i, "2014-05-01 10:00", 1, 1, 50) for i in range(1, 1000)]
    lines.append(sale(1000, "2014-05-01 10:00", 1, 1, "50.01"))
    lines.append(sale(2001, "2014-05-01 10:00", 1, 2, 20000))
    lines.append(sale(3001, "2014-05-01 10:00", 1, 3, 5000))
    star = star_of(spark, lines, customers=customers)
    by_rev = {r.customer_id: r.segment for r in reports.customer_segments(star).collect()}
    assert by_rev == {1: "High Value", 2: "Mid Value", 3: "Low Value"}
    # 50,000.01 over exactly 1,000 lines: VIP only without the frequency test.
    assert {r.customer_id: r.segment for r in dashboard.customer_segments_by_revenue(star).collect()}[1] == "VIP"


def test_product_revenue_merges_namesakes_but_top_products_does_not(spark):
    star = star_of(spark, [sale(1, "2014-05-01 10:00", 3, 1, 5), sale(2, "2014-05-01 10:00", 4, 1, 7)])
    assert reports.top_products(star).count() == 2
    assert [(r.product_name, r.revenue) for r in dashboard.product_revenue(star).collect()] == [("Gamma", 12.0)]


def test_weekday_order_puts_unknown_names_first(spark):
    lines = [
        sale(1, "2014-05-04 10:00", 1, 1, 1, weekday="Sunday"),
        sale(2, "2014-05-05 10:00", 1, 1, 1, weekday="Monday"),
        sale(3, "2014-05-05 10:00", 1, 1, 1, weekday="Mon"),
    ]
    assert [r.weekday for r in reports.weekday_pattern(star_of(spark, lines)).collect()] == ["Mon", "Monday", "Sunday"]


def test_regional_totals_reconcile_with_kpis(spark, sf001):
    from dispensary.sources.tables import read_star

    star = read_star(spark, sf001)
    kpi = dashboard.kpi_summary(star).first().total_revenue
    monthly = dashboard.monthly_revenue(star).agg(F.sum("revenue")).first()[0]
    hourly = dashboard.hourly_revenue(star).agg(F.sum("revenue")).first()[0]
    assert abs(monthly - kpi) < 0.01 and abs(hourly - kpi) < 0.01


def test_peak_hour_span_counts_hours_without_sales_as_zero(spark):
    lines = [sale(1, "2014-05-01 22:00", 1, 1, 100), sale(2, "2014-05-01 01:00", 1, 1, 10)]
    row = insights.peak_hour_span(star_of(spark, lines), width=5).first()
    assert (row.start_hour, row.end_hour, row.revenue) == (18, 22, 100.0)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from dispensary.model import Star
    from dispensary.sources.tables import read_star

    star = read_star(spark, sf001)
    spread = Star(star.products, star.regions, star.customers, star.sales.repartition(13))
    a = sorted(map(tuple, reports.pareto_customers(star).collect()))
    b = sorted(map(tuple, reports.pareto_customers(spread).collect()))
    assert a == b
