"""How often sale lines change places: it decides what a large fact costs in disk and memory."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from dispensary.operators import quality
from dispensary.plans import common, loads, planning, versions
from tests.helpers import sale, star_of

SALES = [sale(1, "2024-01-05 10:00", 1, 1, "1"), sale(1, "2024-01-05 10:00", 1, 1, "1"), sale(2, "2024-02-05 10:00", 1, 1, None)]


@pytest.fixture
def star(spark):
    return star_of(spark, SALES)


def steps(df, pattern):
    """Steps of the plan whose line matches the pattern."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if re.search(pattern, line)]


def test_ids_are_counted_after_lines_were_dealt_out(star):
    """No task keeps a table of all the sale ids that it reads."""
    for report in (common.per_customer(star.sales), planning.sales_cube(star)):
        assert not steps(report, r"Aggregate\(keys=\[[^\]]*sale_id")
    counted = common.per_customer(star.sales.withColumn("customer_id", F.lit(None).cast("bigint"))).collect()
    assert [(r.customer_id, r.sales, r.rows, r.priced) for r in counted] == [(None, 2, 3, 2)]


def test_versions_are_compared_without_widening_rows(star):
    changes = versions.table_changes(star.sales.limit(1), star.sales, "sale_id", [F.col("year"), F.col("month")])
    plan = changes._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(sale_id" in line)
    assert not any("Aggregate" in line for line in plan[dealt:])
