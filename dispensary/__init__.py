"""Pharmacy sales analytics on Spark.

The package turns wide hourly product-sales feeds into a validated warehouse
star (products, regions, customers, sales) and answers business questions over
it.  Operators are DataFrame functions built from Spark built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; nothing collects fact rows to the driver.

Layout:

* ``functions``  -- column expressions: exact rounding, timestamp parsing,
  feed-cell parsing, calendar names, seeded hashing.
* ``sources``    -- reading the tables and the raw feed, writing the warehouse.
* ``operators``  -- reshaping, numbering, integrity checks, customer history,
  approximate aggregates.
* ``plans``      -- the reports and dashboard datasets, feed-to-warehouse loads.
* ``streaming``  -- Structured Streaming versions of the ingest and the KPIs.
* ``jobs``       -- one ``(spark, tables_dir)`` function per named job.
"""

__all__ = ["model"]
