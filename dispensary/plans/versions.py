"""What changed between two versions of a stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.plans.common import dealt_out


def table_changes(old: DataFrame, new: DataFrame, key: str, parts: list[Column]) -> DataFrame:
    """Rows that were added, removed or changed between two versions of a table, matched by ``key``.

    ``parts`` are expressions that cut the table into parts; partition columns serve best.  A first pass
    reduces each part of either version to a digest.  Only parts whose digests differ are read again
    and compared row by row, and partition columns let the scan skip all others.  A row that
    moved to another part changes both.

    Returns ``row_id``, ``change`` (added, removed or changed) and ``changed_columns``: for changed rows, the
    columns whose values differ, in table order.  Copies of a row count as one, and NULL equals NULL.
    """
    columns, names = old.columns, [f"part{i}" for i in range(len(parts))]
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.select(*columns).withColumn("is_new", F.lit(True)))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)"))
    digests = both.groupBy(*(p.alias(n) for p, n in zip(parts, names)), "is_new").agg(
        F.struct(F.count(F.lit(1)), total(1), total(2)).alias("digest")
    )
    differ = digests.groupBy(*names).agg(F.count(F.lit(1)).alias("sides"), F.count_distinct("digest").alias("digests"))
    touched = differ.where("sides < 2 OR digests > 1").select(*names).collect()  # a row a part

    def among(part: Column, values: set) -> Column:
        given = part.isin([v for v in values if v is not None])
        return given | part.isNull() if None in values else given

    chosen = reduce(Column.__and__, (among(p, {t[n] for t in touched}) for p, n in zip(parts, names)), F.lit(bool(touched)))
    row = F.struct(*columns)
    # Dealt out as they are: few rows share a key, so grouping them before would only widen them.
    sides = dealt_out(both.where(chosen), key).groupBy(F.col(key).alias("row_id")).agg(
        F.min(F.when(~F.col("is_new"), row)).alias("was"), F.min(F.when(F.col("is_new"), row)).alias("now")
    )
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    differing = [F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), c) for c in columns]
    return sides.where(~F.col("was").eqNullSafe(F.col("now"))).select(
        "row_id", change.alias("change"), F.when(change == "changed", F.concat_ws(",", *differing)).alias("changed_columns")
    )


def warehouse_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Changes of customers and sales between two versions of the warehouse (``customers`` and ``sales`` of each)."""
    customers = table_changes(old["customers"], new["customers"], "customer_id", [F.pmod(F.xxhash64("customer_id"), F.lit(1024))])
    sales = table_changes(old["sales"], new["sales"], "sale_id", [F.col("year"), F.col("month")])
    named = lambda changes, table: changes.select(F.lit(table).alias("table_name"), "row_id", "change", "changed_columns")
    return named(customers, "customers").unionByName(named(sales, "sales_fact"))
