"""The raw wide hourly feed: one line per outlet hour, one text cell per product code.

Columns are always bound by header name, never by position, so a file whose
columns come in another order reads the same.  Quantity cells stay text until
:func:`typed_feed` reads them with the plain-decimal rule of
:mod:`dispensary.functions.cells`.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.functions.cells import cell_quantity, clean_cell, is_plain_decimal
from dispensary.operators.numbering import number_file_lines

log = logging.getLogger(__name__)

# The feed's eight product-code columns; upper-cased they equal products.product_code.
FEED_CODES = ["m01ab", "m01ae", "n02ba", "n02be", "n05b", "n05c", "r03", "r06"]

# Line identity and delivery columns of a stored feed table.
LINE_COLUMNS = [("feed_file", "string"), ("line_no", "bigint"), ("arrived_at", "timestamp_ntz")]
# Calendar columns as the source wrote them.
CALENDAR_COLUMNS = [("year", "int"), ("month", "int"), ("hour", "int"), ("weekday_name", "string")]

# All columns of a stored feed table, quantity cells as text.
FEED_COLUMNS = [*LINE_COLUMNS, ("datum", "string"), *[(c, "string") for c in FEED_CODES], *CALENDAR_COLUMNS]

# Header names of a delivered CSV file and the feed column each one fills.
CSV_HEADER_NAMES = {"datum": "datum", "Year": "year", "Month": "month", "Hour": "hour", "Weekday Name": "weekday_name"}


def raw_feed(df: DataFrame, codes: list[str] = FEED_CODES) -> DataFrame:
    """Select the feed columns by name, quantity cells as text."""
    cols = [F.col(c).cast(t).alias(c) for c, t in LINE_COLUMNS]
    cols.append(F.col("datum").cast("string").alias("datum"))
    cols += [F.col(c).cast("string").alias(c) for c in codes]
    cols += [F.col(c).cast(t).alias(c) for c, t in CALENDAR_COLUMNS]
    return df.select(cols)


def read_feed_table(spark: SparkSession, path: str, codes: list[str] = FEED_CODES) -> DataFrame:
    """A stored feed table (Parquet) with quantity cells as text, read with the feed's declared schema."""
    columns = [*LINE_COLUMNS, ("datum", "string"), *[(c, "string") for c in codes], *CALENDAR_COLUMNS]
    schema = ", ".join(f"{c} {t}" for c, t in columns)
    return raw_feed(spark.read.schema(schema).parquet(path), codes)


def read_feed_csv(spark: SparkSession, path: str, codes: list[str] = FEED_CODES) -> DataFrame:
    """Delivered CSV files with a header, bound by header name.

    Every column is read as text (no schema inference, no positional schema),
    header names are matched case-insensitively to the feed's names, and each
    line carries its file and line number.  ``arrived_at`` is the file's
    modification time.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    lookup = {k.lower(): v for k, v in CSV_HEADER_NAMES.items()}
    own = [F.col(f"`{c}`").alias(lookup.get(c.strip().lower(), c.strip().lower())) for c in df.columns]
    arrived = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    placed = df.select(*own, F.col("_metadata.file_path").alias("feed_file"), arrived.alias("arrived_at"))
    return raw_feed(number_file_lines(placed, "line_no"), codes)


def read_wide_csv(spark: SparkSession, path: str, codes: list[str] = FEED_CODES) -> DataFrame:
    """Delivered CSV files read by header name into typed columns (see :func:`read_feed_csv`)."""
    return typed_feed(read_feed_csv(spark, path, codes), codes)


def typed_feed(raw: DataFrame, codes: list[str] = FEED_CODES) -> DataFrame:
    """The feed with each quantity cell read as ``decimal(20,9)``; non-numbers become NULL.

    Zero and negative values are kept; NaN, NA, blank, ``1,5`` and other text
    become NULL.
    """
    return raw.select([cell_quantity(F.col(c)).alias(c) if c in codes else F.col(c) for c in raw.columns])


def non_numeric_cells(codes: list[str] = FEED_CODES) -> Column:
    """How many of a line's non-blank quantity cells are not plain decimals."""
    junk = [F.coalesce((F.col(c) != "0") & (clean_cell(F.col(c)) != ""), F.lit(False)) & ~is_plain_decimal(F.col(c)) for c in codes]
    return sum((j.cast("int") for j in junk), F.lit(0))


def report_non_numeric(feed: DataFrame, codes: list[str] = FEED_CODES) -> int:
    """Count the non-blank quantity cells that are no plain decimals, log the number and return it.

    A scan of the quantity columns alone.
    """
    found = feed.agg(F.sum(non_numeric_cells(codes))).first()[0] or 0
    log.warning("%d quantity cells are not numeric and count as missing", found)
    return found
