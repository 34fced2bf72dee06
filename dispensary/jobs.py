"""Named jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``: the session and the folder holding the
Parquet tables (``sales_fact.parquet``, ``products.parquet``, ...).  Parameters
are the job's configured values; call the underlying operator directly to
choose others.  Jobs that write (loads, layouts, streams) work in a fresh
sub-folder of the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary import model
from dispensary.operators import approx, history, quality, transform
from dispensary.plans import activity, baskets, dashboard, insights, loads, maintenance, monthly, planning, reports
from dispensary.session import fresh_folder
from dispensary.sources.feed import FEED_CODES, read_feed_table, report_non_numeric, typed_feed
from dispensary.sources.tables import read_customer_updates, read_promotions, read_star, read_table
from dispensary.sources import warehouse
from dispensary.sources.warehouse import Warehouse

# Period boundaries the declining-products and trailing-revenue jobs report on.
DECLINING_PRIOR_START = "2024-07-01"
DECLINING_RECENT_START = "2024-10-01"
TRAILING_AS_OF = "2024-07-01"


# ------------------------------------------------------------------ reports
def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products(read_star(spark, tables_dir), n=10)


def trailing_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trailing_monthly_revenue(read_star(spark, tables_dir), as_of=TRAILING_AS_OF, months=12)


def regional_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regional_contribution(read_star(spark, tables_dir))


def order_value_by_customer_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.order_value_by_customer_type(read_star(spark, tables_dir))


def quarterly_product_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_product_activity(read_star(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.month_over_month_growth(read_star(spark, tables_dir))


def top_products_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_products_per_region(read_star(spark, tables_dir), n=3)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_segments(read_star(spark, tables_dir))


def declining_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.declining_products(
        read_star(spark, tables_dir), prior_start=DECLINING_PRIOR_START, recent_start=DECLINING_RECENT_START
    )


def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_pattern(read_star(spark, tables_dir))


def cumulative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cumulative_revenue(read_star(spark, tables_dir), n=100)


def cross_sell_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cross_sell_pairs(read_star(spark, tables_dir), min_count=50, n=10)


def category_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_yoy_growth(read_star(spark, tables_dir))


def pareto_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pareto_customers(read_star(spark, tables_dir), share="0.8")


def hourly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_pattern(read_star(spark, tables_dir))


# ---------------------------------------------------------------- dashboard
def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpi_summary(read_star(spark, tables_dir))


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.product_revenue(read_star(spark, tables_dir), n=8)


def regional_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.regional_revenue(read_star(spark, tables_dir))


def customer_type_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.customer_type_performance(read_star(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.monthly_revenue(read_star(spark, tables_dir))


def hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.hourly_revenue(read_star(spark, tables_dir))


def customer_segments_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.customer_segments_by_revenue(read_star(spark, tables_dir))


def month_over_month_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.month_over_month_rounded(read_star(spark, tables_dir))


def category_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.category_revenue_by_region(read_star(spark, tables_dir), category="Pain Relief")




# ------------------------------------------------------------- follow-ups
def top_product_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_product_revenue_share(read_star(spark, tables_dir), n=3)


def regional_gap_to_leader(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.regional_gap_to_leader(read_star(spark, tables_dir))


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.segment_revenue_share(read_star(spark, tables_dir))


def customer_type_volume_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.customer_type_volume_ratio(read_star(spark, tables_dir))


def peak_hour_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.peak_hour_span(read_star(spark, tables_dir), width=5)


def pair_basket_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.pair_basket_share(read_star(spark, tables_dir))


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.calendar_dimension(read_star(spark, tables_dir).sales)


def promotion_sales_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.promotion_sales_lift(read_promotions(spark, tables_dir), read_star(spark, tables_dir))


def promotion_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    booked = read_promotions(spark, tables_dir).unionByName(read_promotions(spark, tables_dir, "team_promotions"))
    return insights.promotion_overlap_report(booked, read_star(spark, tables_dir))


# ---------------------------------------------------------- approximate
def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(read_star(spark, tables_dir).sales)


def approx_revenue_quantiles_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_revenue_quantiles_by_product(read_star(spark, tables_dir).sales)


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_customers(read_star(spark, tables_dir).sales, share=0.01)


# --------------------------------------------------------------- checks
def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(read_star(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(read_star(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_star(spark, tables_dir))


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    given = read_table(spark, tables_dir, "regions").select("region_id", "region_name", "zone")
    filled = quality.apply_defaults(given, model.REGION_DEFAULTS)
    return model.conform(filled, model.REGIONS_COLUMNS)


def fact_value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_value_checks(read_star(spark, tables_dir).sales)


def calendar_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.calendar_consistency_check(read_star(spark, tables_dir).sales)


def repair_sale_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repair_sale_datetime(read_star(spark, tables_dir).sales)


def customer_dimension_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return quality.customer_dimension_cleanup(star.customers, star.regions)


# ----------------------------------------------------------------- feed
def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, f"{tables_dir.rstrip('/')}/hourly_feed.parquet")


def read_wide_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _feed(spark, tables_dir)
    report_non_numeric(raw)
    columns = ["feed_file", "line_no", "arrived_at", "datum", *FEED_CODES, "year", "month", "hour", "weekday_name"]
    return typed_feed(raw).select(columns)


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.parse_timestamps(_feed(spark, tables_dir), day_first=False)


def unpivot_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.unpivot_quantities(_feed(spark, tables_dir))


def keep_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.keep_positive(transform.unpivot_quantities(_feed(spark, tables_dir)))


def lookup_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = transform.keep_positive(transform.unpivot_quantities(_feed(spark, tables_dir)))
    return transform.lookup_products(cells, read_star(spark, tables_dir).products)


def feed_rejected_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.rejected_cells(_feed(spark, tables_dir))


def feed_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.feed_delivery_audit(_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, fresh_folder(spark, "quarantine"))
    return loads.quarantine_feed(wh, _feed(spark, tables_dir))


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return transform.build_star(_feed(spark, tables_dir), star.products, star.regions, star.customers).sales


def feed_to_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans.feed_reports import feed_top_products

    return feed_top_products(_feed(spark, tables_dir), read_star(spark, tables_dir).products, n=10)


# ------------------------------------------------------- reshaping steps
def compute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return transform.compute_revenue(star.sales, star.products)


def attach_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.attach_calendar(read_star(spark, tables_dir).sales, derive=True)


def assign_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.assign_customers(read_star(spark, tables_dir).sales, n=20)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform.assign_surrogate_keys(read_star(spark, tables_dir).sales, start=1)


def build_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = read_star(spark, tables_dir).products.drop("product_id")
    return transform.build_products(catalog)


def build_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    given = read_star(spark, tables_dir).regions.select("region_name", "zone")
    return transform.build_regions(given, country="Estavia")


def build_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = read_star(spark, tables_dir).sales.select("customer_id")
    return transform.build_customers(keys, n_hospitals=8, n_regions=5)


# ----------------------------------------------------- customer history
def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(read_star(spark, tables_dir).customers, read_customer_updates(spark, tables_dir))


def region_revenue_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return history.region_revenue_point_in_time(
        star.sales, star.customers, read_customer_updates(spark, tables_dir), star.regions
    )


# ------------------------------------------------------ warehouse writes
def _copy_of_warehouse(spark: SparkSession, tables_dir: str, purpose: str, tables: list[str]) -> Warehouse:
    """A fresh warehouse in the shared folder holding copies of the given tables."""
    wh = Warehouse(spark, fresh_folder(spark, purpose))
    star = read_star(spark, tables_dir).tables()
    for t in tables:
        wh.append(t, star[t])
    return wh


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _copy_of_warehouse(spark, tables_dir, "upsert", ["customers"])
    return loads.upsert_customers(wh, read_customer_updates(spark, tables_dir))


def dedupe_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _copy_of_warehouse(spark, tables_dir, "dedupe", ["sales"])
    return loads.dedupe_fact(wh)


def write_fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.write_fact_layout(read_star(spark, tables_dir).sales, fresh_folder(spark, "layout"))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    return loads.load_warehouse(wh, read_star(spark, tables_dir))


def warehouse_load_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    return loads.warehouse_load_from_feed(wh, _feed(spark, tables_dir), star.products, star.regions, star.customers)


def append_feed_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _copy_of_warehouse(spark, tables_dir, "append", ["sales"])
    star = read_star(spark, tables_dir)
    return loads.append_feed_to_fact(wh, _feed(spark, tables_dir), star.products, star.customers)


def run_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans.sql import run_sql as run

    return run(read_star(spark, tables_dir), RUN_SQL_EXAMPLE)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.refresh(read_star(spark, tables_dir), fresh_folder(spark, "dashboard"))


def clean_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _copy_of_warehouse(spark, tables_dir, "clean", ["sales"])
    star = read_star(spark, tables_dir)
    return maintenance.clean_sales_fact(wh, star.products, star.customers)


def nightly_warehouse_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _copy_of_warehouse(spark, tables_dir, "nightly", ["customers", "sales"])
    monthly.monthly_sales(wh)
    updates, products = read_customer_updates(spark, tables_dir), read_star(spark, tables_dir).products
    return maintenance.nightly_update(wh, _feed(spark, tables_dir), updates, products)


# A statement over the four warehouse tables that the run_sql job executes.
RUN_SQL_EXAMPLE = """
SELECT r.region_name, p.category, SUM(s.revenue) AS revenue, COUNT(*) AS lines
FROM sales s JOIN products p ON s.product_id = p.product_id
JOIN customers c ON s.customer_id = c.customer_id JOIN regions r ON c.region_id = r.region_id
GROUP BY r.region_name, p.category
"""


# ------------------------------------------------------------ streaming
def _stored_file_pattern(tables_dir: str, name: str) -> str:
    """A file-stream path for one stored table file.

    File streams watch folders; a one-letter character class turns the file
    name into a pattern whose folder is the tables folder.
    """
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _feed_source(tables_dir: str) -> str:
    return _stored_file_pattern(tables_dir, "hourly_feed")


def _fact_source(tables_dir: str) -> str:
    return _stored_file_pattern(tables_dir, "sales_fact")


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.streaming import jobs as streams

    star = read_star(spark, tables_dir)
    return streams.stream_feed_ingest(
        spark, _feed_source(tables_dir), fresh_folder(spark, "feed-ingest"), star.products, star.customers
    )


def stream_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.streaming import jobs as streams

    products = read_star(spark, tables_dir).products
    return streams.stream_kpi_summary(spark, _feed_source(tables_dir), fresh_folder(spark, "feed-kpis"), products)


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.streaming import jobs as streams

    products = read_star(spark, tables_dir).products
    return streams.stream_hourly_revenue(
        spark, _feed_source(tables_dir), fresh_folder(spark, "feed-hourly"), products, lateness_days=45
    )


def stream_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.streaming import jobs as streams

    return streams.stream_customer_activity(spark, _fact_source(tables_dir), fresh_folder(spark, "customer-activity"))


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.streaming import jobs as streams

    return streams.stream_monthly_revenue(
        spark, _fact_source(tables_dir), fresh_folder(spark, "monthly-stream"), delay_days=30
    )


# ------------------------------------------------------------ planning
def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.sales_cube(read_star(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.customer_cohort_retention(read_star(spark, tables_dir).sales)


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.demand_forecast(read_star(spark, tables_dir).sales)


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.revenue_change_drivers(read_star(spark, tables_dir).sales)


def repeat_purchase_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = read_star(spark, tables_dir)
    return planning.repeat_purchase_forecast(star.sales, star.customers)


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the daily summaries, and answers from them alone."""
    path = fresh_folder(spark, "daily-customers")
    activity.daily_customers(read_star(spark, tables_dir).sales).write.parquet(path)
    return activity.rolling_active_customers(spark.read.parquet(path))


def unusual_sales_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.unusual_sales_hours(read_star(spark, tables_dir).sales)


def frequent_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(read_star(spark, tables_dir).sales)


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.product_groups(read_star(spark, tables_dir).sales)


def product_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.product_suppliers(*[read_table(spark, tables_dir, t) for t in ("lineitem", "part", "supplier")])


# ------------------------------------------------------------ corrections
def revenue_by_repaired_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans import corrections

    return corrections.revenue_by_repaired_month(read_star(spark, tables_dir))


def late_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans import corrections

    return corrections.late_sale_lines(read_star(spark, tables_dir), delay_days=30)


def therapeutic_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans import corrections

    return corrections.therapeutic_class_mix(read_star(spark, tables_dir))


def repaired_month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans import corrections

    return corrections.repaired_month_over_month_growth(read_star(spark, tables_dir))


def late_line_impact_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dispensary.plans import corrections

    return corrections.late_line_impact_by_product(read_star(spark, tables_dir), delay_days=30)
