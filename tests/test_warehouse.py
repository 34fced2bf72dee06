"""Loads, layouts and in-place changes of a warehouse on storage."""

from __future__ import annotations

import tempfile

import pytest

from dispensary import model
from dispensary.operators import quality
from dispensary.plans import loads
from tests.helpers import sale, star_of


def test_checks_find_one_violation_each(spark):
    lines = [sale(1, "2014-05-01 10:00", 1, 9, 5, quantity=None)]
    products = [(1, "A", "a", "c", "t", 1), (2, "A", "b", "c", "t", 1)]
    from decimal import Decimal

    products = [tuple(p[:5]) + (Decimal(1),) for p in products]
    star = star_of(spark, lines, products=products)
    assert [(r.table_name, r.column_name) for r in quality.check_not_null(star).collect()] == [("sales", "quantity")]
    assert [(r.key_column, r.key_value, r.occurrences) for r in quality.check_unique(star).collect()] == [("product_code", "A", 2)]
    assert [(r.edge, r.child_id, r.missing_id) for r in quality.check_foreign_keys(star).collect()] == [("sale_customer", 1, 9)]


def test_defaults_fill_only_absent_columns(spark):
    df = spark.createDataFrame([(1, "North", "Urban")], "region_id bigint, region_name string, zone string")
    assert quality.apply_defaults(df, {"country": "Serbia"}).first().country == "Serbia"
    present = spark.createDataFrame([(1, "North", None, "Urban")], model.ddl(model.REGIONS_COLUMNS))
    assert quality.apply_defaults(present, {"country": "Serbia"}).first().country is None
