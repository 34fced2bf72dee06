"""Feed parsing, reshaping and the fact built from it."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from dispensary import jobs, model
from dispensary.functions.cells import cell_quantity
from dispensary.functions.timeparse import parse_datetime
from dispensary.operators import transform
from dispensary.sources.feed import FEED_CODES, FEED_COLUMNS, read_feed_csv, read_feed_table, report_non_numeric, typed_feed
from dispensary.sources.tables import read_star


def test_timestamp_formats_and_preference(spark):
    texts = ["1/2/2014 8:00", "1/13/2014 8:00", "junk", " 2014-02-03 04:05:06 ", "2014-02-03", "13/25/2014 1:00", None, "2/29/2023 1:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    day_first = [r[0] for r in df.select(parse_datetime(F.col("s"), day_first=True)).collect()]
    month_first = [r[0] for r in df.select(parse_datetime(F.col("s"), day_first=False)).collect()]
    d = dt.datetime
    assert day_first[:3] == [d(2014, 2, 1, 8), d(2014, 1, 13, 8), None]
    assert month_first[:2] == [d(2014, 1, 2, 8), d(2014, 1, 13, 8)]
    assert month_first[3:] == [d(2014, 2, 3, 4, 5, 6), d(2014, 2, 3), None, None, None]


def test_only_plain_decimals_are_numbers(spark):
    cells = ["0", "-1", "", "NaN", "NA", "0.5", "1,5", " 2 ", None, "0.333333333"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(cell_quantity(F.col("c"))).collect()]
    assert got == [Decimal(0), Decimal(-1), None, None, None, Decimal("0.5"), None, Decimal(2), None, Decimal("0.333333333")]


def test_keep_positive_keeps_only_numbers_above_zero(spark):
    # Invented feed line with one cell of each kind.
    row = {"feed_file": "f", "line_no": 1, "arrived_at": dt.datetime(2025, 2, 1), "datum": "1/1/2025 0:00",
           "m01ab": "0", "m01ae": "-1", "n02ba": " ", "n02be": "NaN", "n05b": "NA", "n05c": "0.5", "r03": "1,5", "r06": None,
           "year": 2025, "month": 1, "hour": 0, "weekday_name": "Wednesday"}
    feed = spark.createDataFrame([tuple(row[c] for c, _ in FEED_COLUMNS)], model.ddl(FEED_COLUMNS))
    kept = transform.keep_positive(transform.unpivot_quantities(feed)).collect()
    assert [(r.product_code, r.quantity) for r in kept] == [("N05C", Decimal("0.5"))]


def test_revenue_rounds_half_to_even(spark):
    df = spark.createDataFrame([(Decimal("0.25"), Decimal("12.50")), (Decimal("0.75"), Decimal("12.50"))], "q decimal(20,9), p decimal(12,2)")
    assert [r[0] for r in df.select(transform.line_revenue(F.col("q"), F.col("p"))).collect()] == [Decimal("3.12"), Decimal("9.38")]


def test_built_fact_properties(spark, sf001):
    fact = jobs.build_star(spark, sf001).cache()
    star = read_star(spark, sf001)
    n = fact.count()
    ids = fact.agg(F.min("sale_id"), F.max("sale_id"), F.count_distinct("sale_id")).first()
    assert tuple(ids) == (1, n, n)
    assert fact.join(star.customers, "customer_id", "left_anti").count() == 0
    assert fact.where(F.col("quantity") <= 0).count() == 0
    assert fact.groupBy("sale_datetime", "product_id", "customer_id", "quantity").count().count() <= n
    # Same lines and codes on a second run get the same customers.
    again = jobs.build_star(spark, sf001)
    assert fact.select("sale_id", "customer_id").exceptAll(again.select("sale_id", "customer_id")).count() == 0
    fact.unpersist()


def test_sale_ids_follow_time_then_product(spark, sf001):
    fact = jobs.build_star(spark, sf001)
    ordered = [r.sale_id for r in fact.orderBy("sale_datetime", "product_id", "sale_id").select("sale_id").collect()]
    assert ordered == sorted(ordered)


def test_csv_columns_bind_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Invented delivery: columns in an unusual order.
    with open(os.path.join(folder, "2014-01.csv"), "w") as f:
        f.write("R06,datum,Year,M01AB,M01AE,N02BA,N02BE,N05B,N05C,R03,Month,Hour,Weekday Name\n")
        f.write("0,1/2/2014 8:00,2014,0,0.67,0.4,2,0,0,0,1,8,Thursday\n")
        f.write("1.5,1/2/2014 9:00,2014,NaN,,0,0,0,0,0,1,9,Thursday\n")
    raw = read_feed_csv(spark, folder)
    typed = typed_feed(raw).orderBy("line_no").collect()
    assert [r.line_no for r in typed] == [1, 2]
    assert typed[0].m01ae == Decimal("0.67") and typed[0].r06 == Decimal(0) and typed[1].r06 == Decimal("1.5")
    assert typed[1].m01ab is None and typed[0].weekday_name == "Thursday"


def test_one_feed_hour_gives_three_priced_lines(spark):
    products = spark.createDataFrame(
        [(1, "M01AB", "A", "Pain Relief", "NSAIDs", Decimal("12.50")), (2, "M01AE", "B", "Pain Relief", "NSAIDs", Decimal("15.75")),
         (3, "N02BA", "C", "Pain Relief", "Analgesics", Decimal("8.20")), (4, "N02BE", "D", "Pain Relief", "Analgesics", Decimal("6.50"))],
        model.ddl(model.PRODUCTS_COLUMNS),
    )
    customers = spark.createDataFrame([(7, "X", "Hospital", 1)], model.ddl(model.CUSTOMERS_COLUMNS))
    row = {"feed_file": "f", "line_no": 1, "arrived_at": dt.datetime(2014, 2, 1), "datum": "1/2/2014 8:00",
           "m01ab": "0", "m01ae": "0.67", "n02ba": "0.4", "n02be": "2", "n05b": "0", "n05c": "0", "r03": "0", "r06": "0",
           "year": 2014, "month": 1, "hour": 8, "weekday_name": "Thursday"}
    feed = spark.createDataFrame([tuple(row[c] for c, _ in FEED_COLUMNS)], model.ddl(FEED_COLUMNS))
    fact = transform.build_sales(feed, products, customers, day_first=True).orderBy("sale_id").collect()
    assert [(r.sale_id, r.product_id, r.revenue, r.sale_datetime) for r in fact] == [
        (1, 2, Decimal("10.55"), dt.datetime(2014, 2, 1, 8)),
        (2, 3, Decimal("3.28"), dt.datetime(2014, 2, 1, 8)),
        (3, 4, Decimal("13.00"), dt.datetime(2014, 2, 1, 8)),
    ]


def test_assign_customers_is_uniform_and_partition_independent(spark, sf001):
    sales = read_star(spark, sf001).sales
    a = transform.assign_customers(sales, n=20)
    b = transform.assign_customers(sales.repartition(7), n=20)
    assert a.exceptAll(b).count() == 0
    counts = [r[1] for r in a.groupBy("customer_id").count().collect()]
    total = sum(counts)
    assert len(counts) == 20 and all(0.8 / 20 <= c / total <= 1.2 / 20 for c in counts)


def test_build_customers_names_by_rank(spark, sf001):
    rows = jobs.build_customers(spark, sf001).orderBy("customer_id").collect()
    assert rows[0].customer_name == "Hospital A" and rows[8].customer_name == "Pharmacy I"
    assert rows[26].customer_name == "Pharmacy 27"
    assert {r.customer_type for r in rows} <= {"Hospital", "Retail Pharmacy", "Online Pharmacy"}
    assert {r.region_id for r in rows} <= set(range(1, 6))


def test_read_wide_feed_keeps_every_stored_row(spark, sf001):
    raw = read_feed_table(spark, os.path.join(sf001, "hourly_feed.parquet"))
    assert jobs.read_wide_feed(spark, sf001).count() == raw.count()


def test_cells_that_are_no_numbers_are_counted(spark, caplog):
    cells = ["1", "NaN", " 2 ", "", None, "1,5", "0", "-1"]  # made up for the test
    feed = spark.createDataFrame([tuple(cells)], ", ".join(f"{c} string" for c in FEED_CODES))
    assert report_non_numeric(feed) == 2
    assert "2 quantity cells are not numeric" in caplog.text


def test_first_delivery_of_each_line(spark):
    rows = [("a", 1, 2, "late"), ("a", 1, 1, "early"), ("a", 2, 2, "only"), ("b", 1, 5, "x"), (None, 1, 3, "z"), (None, 1, 3, "y")]
    feed = spark.createDataFrame(rows, "feed_file string, line_no bigint, arrived_at int, datum string")
    got = {tuple(r) for r in transform.first_deliveries(feed).collect()}
    assert got == {("a", 1, 1, "early"), ("a", 2, 2, "only"), ("b", 1, 5, "x"), (None, 1, 3, "y")}


def test_large_file_is_numbered_by_several_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    sizes = {"a.csv": 6000, "b.csv": 3}
    for name, size in sizes.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("datum,Year,Month,Hour,Weekday Name," + ",".join(FEED_CODES) + "\n")
            f.writelines(f"line {i},2014,1,8,Thursday,0,0,0,0,0,0,0,0\n" for i in range(1, size + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        feed = read_feed_csv(spark, folder)
        assert feed.select(F.spark_partition_id()).distinct().count() > 1
        rows = feed.select("feed_file", "line_no", "datum").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 6003 and all(r.datum == f"line {r.line_no}" for r in rows)


def test_feed_is_read_once_for_a_load(spark, sf001):
    hours = transform.feed_hours(read_feed_table(spark, os.path.join(sf001, "hourly_feed.parquet")))
    assert hours._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def _rows_scanned(df) -> int:
    """Rows that the Parquet scans of an executed plan gave out."""
    def visit(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return visit(node.plan())
        own = node.metrics().apply("numOutputRows").value() if name == "FileSourceScanExec" else 0
        return own + sum(visit(node.children().apply(i)) for i in range(node.children().size()))

    return visit(df._jdf.queryExecution().executedPlan())
