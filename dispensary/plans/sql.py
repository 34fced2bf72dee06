"""Running caller-supplied SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.model import Star


@contextmanager
def bound_views(spark: SparkSession, tables: dict[str, DataFrame]) -> Iterator[None]:
    """Bind tables as temporary views; afterwards the session has the views it had before."""
    temporary = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    hidden = {name: spark.table(name) for name in tables if name in temporary}
    try:
        for name, df in tables.items():
            # Dropping a view uncaches the plan it shows; with a filter that is not the caller's cached table.
            df.where(F.lit(True)).createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in hidden.items():
            df.createOrReplaceTempView(name)


def run_sql(star: Star, statement: str, args: dict | None = None) -> DataFrame:
    """Run a Spark SQL statement over the tables ``products``, ``regions``, ``customers`` and ``sales``.

    The tables are bound as views for this statement alone, so views of the same names in
    the session stay as they were; named parameters (``:name``) are passed through ``args``.
    """
    spark = star.sales.sparkSession
    with bound_views(spark, star.tables()):
        return spark.sql(statement, args=args) if args else spark.sql(statement)
