"""Small warehouse tables built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dispensary import model
from dispensary.model import Star

PRODUCTS = [
    (1, "M01AB", "Alpha", "Pain Relief", "NSAIDs", Decimal("12.50")),
    (2, "M01AE", "Beta", "Pain Relief", "NSAIDs", Decimal("15.75")),
    (3, "N02BA", "Gamma", "Pain Relief", "Analgesics", Decimal("8.20")),
    (4, "N02BE", "Gamma", "Mental Health", "Analgesics", Decimal("6.50")),
]
REGIONS = [(1, "North", "Estavia", "Urban"), (2, "South", "Estavia", "Rural")]
CUSTOMERS = [
    (1, "Hospital A", "Hospital", 1),
    (2, "Pharmacy B", "Retail Pharmacy", 2),
    (3, "Pharmacy C", "Online Pharmacy", 1),
]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def sale(sale_id, when, product_id, customer_id, revenue, quantity="1", hour=None, weekday="Monday"):
    t = ts(when)
    return (
        sale_id,
        t,
        product_id,
        customer_id,
        None if quantity is None else Decimal(str(quantity)),
        None if revenue is None else Decimal(str(revenue)),
        t.year,
        t.month,
        t.hour if hour is None else hour,
        weekday,
    )


def star_of(spark, sales, products=PRODUCTS, regions=REGIONS, customers=CUSTOMERS) -> Star:
    return Star(
        products=spark.createDataFrame(products, model.ddl(model.PRODUCTS_COLUMNS)),
        regions=spark.createDataFrame(regions, model.ddl(model.REGIONS_COLUMNS)),
        customers=spark.createDataFrame(customers, model.ddl(model.CUSTOMERS_COLUMNS)),
        sales=spark.createDataFrame(sales, model.ddl(model.SALES_COLUMNS)),
    )
