"""Reading the warehouse and side tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispensary import model
from dispensary.model import Star

# Name of the stored file of each warehouse table in a tables folder.
STORED_NAMES = {
    "products": "products",
    "regions": "regions",
    "customers": "customers",
    "sales": "sales_fact",
}


def read_table(spark: SparkSession, folder: str, name: str, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet`` (a file or a folder of files).

    With ``columns``, the declared schema is given to the reader, so no file
    footers are read to infer it -- with thousands of files that inference is
    a job of its own -- and columns bind by name.
    """
    reader = spark.read.schema(model.ddl(columns)) if columns else spark.read
    df = reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return model.conform(df, columns) if columns else df


def read_star(spark: SparkSession, folder: str) -> Star:
    """The four warehouse tables of a folder, each read with its declared schema when first used."""
    return Star(loader=lambda name: read_table(spark, folder, STORED_NAMES[name], model.TABLE_COLUMNS[name]))


def read_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_updates", model.CUSTOMER_UPDATES_COLUMNS)


def read_promotions(spark: SparkSession, folder: str, name: str = "promotions") -> DataFrame:
    return read_table(spark, folder, name, model.PROMOTIONS_COLUMNS)
