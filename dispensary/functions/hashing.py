"""Seeded, repeatable draws from row keys.

Spark's ``rand(seed)`` depends on how rows are partitioned, so a draw made
with it changes when the data is repartitioned or a task is retried.  These
draws hash the seed, a purpose tag and the row key instead, so a value depends
only on the key: the same on every run, on every partitioning, on any executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(n, seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform integer in ``0 .. n-1`` for each key (``n`` may be a Column)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    bound = n if isinstance(n, Column) else F.lit(int(n)).cast("bigint")
    return F.pmod(h, bound)


def uniform_choice(options: list[str], seed: int, purpose: str, *keys: Column) -> Column:
    """One of ``options``, drawn uniformly and repeatably for each key."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (uniform_int(len(options), seed, purpose, *keys) + 1).cast("int"))
