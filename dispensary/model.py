"""Warehouse schemas and the ``Star`` bundle of the four warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names and Spark types of each warehouse table, in table order.
PRODUCTS_COLUMNS = [
    ("product_id", "bigint"),
    ("product_code", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("therapeutic_class", "string"),
    ("unit_price", "decimal(12,2)"),
]
REGIONS_COLUMNS = [
    ("region_id", "bigint"),
    ("region_name", "string"),
    ("country", "string"),
    ("zone", "string"),
]
CUSTOMERS_COLUMNS = [
    ("customer_id", "bigint"),
    ("customer_name", "string"),
    ("customer_type", "string"),
    ("region_id", "bigint"),
]
SALES_COLUMNS = [
    ("sale_id", "bigint"),
    ("sale_datetime", "timestamp_ntz"),
    ("product_id", "bigint"),
    ("customer_id", "bigint"),
    ("quantity", "decimal(20,9)"),
    ("revenue", "decimal(18,2)"),
    ("year", "int"),
    ("month", "int"),
    ("hour", "int"),
    ("weekday", "string"),
]
CUSTOMER_UPDATES_COLUMNS = [
    ("update_id", "bigint"),
    ("customer_id", "bigint"),
    ("changed_at", "timestamp_ntz"),
    ("customer_name", "string"),
    ("customer_type", "string"),
    ("region_id", "bigint"),
]
PROMOTIONS_COLUMNS = [
    ("promo_id", "bigint"),
    ("product_id", "bigint"),
    ("region_id", "bigint"),
    ("starts_on", "date"),
    ("ends_on", "date"),
    ("discount_pct", "decimal(5,2)"),
]

TABLE_COLUMNS = {
    "products": PRODUCTS_COLUMNS,
    "regions": REGIONS_COLUMNS,
    "customers": CUSTOMERS_COLUMNS,
    "sales": SALES_COLUMNS,
}

# Columns that the warehouse declares NOT NULL.
REQUIRED_COLUMNS = {
    "products": [c for c, _ in PRODUCTS_COLUMNS],
    "regions": ["region_id", "region_name"],
    "customers": [c for c, _ in CUSTOMERS_COLUMNS],
    "sales": [c for c, _ in SALES_COLUMNS],
}

# Primary keys and unique columns of the warehouse.
UNIQUE_KEYS = [
    ("products", "product_id"),
    ("products", "product_code"),
    ("regions", "region_id"),
    ("regions", "region_name"),
    ("customers", "customer_id"),
    ("sales", "sale_id"),
]

# Declared column defaults.
REGION_DEFAULTS = {"country": "Estavia"}

# Customer types of the warehouse, in their canonical spelling.
CUSTOMER_TYPES = ["Hospital", "Retail Pharmacy", "Online Pharmacy"]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``"a bigint, b string"``."""
    return ", ".join(f"{c} {t}" for c, t in columns)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select the given columns by name, cast to their declared types, in order.

    Binding by name means the physical column order of a source never matters;
    casts that are already satisfied are removed by the optimizer.
    """
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns])


class Star:
    """The warehouse: three dimensions and the sales fact, as lazy DataFrames.

    Tables may be given directly or by a ``loader`` called with a table name
    the first time that table is used, so a report touching only the fact
    never resolves the dimensions.
    """

    NAMES = ("products", "regions", "customers", "sales")

    def __init__(
        self,
        products: DataFrame | None = None,
        regions: DataFrame | None = None,
        customers: DataFrame | None = None,
        sales: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
    ):
        self._tables = {"products": products, "regions": regions, "customers": customers, "sales": sales}
        self._loader = loader

    def _get(self, name: str) -> DataFrame:
        if self._tables[name] is None:
            if self._loader is None:
                raise ValueError(f"the star has no {name} table")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def regions(self) -> DataFrame:
        return self._get("regions")

    @property
    def customers(self) -> DataFrame:
        return self._get("customers")

    @property
    def sales(self) -> DataFrame:
        return self._get("sales")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in self.NAMES}
