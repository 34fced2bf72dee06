"""Connected components: inside one task with numpy, and over the cluster with DataFrames."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a[i], b[i]), each node's smallest reachable node."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        if np.array_equal(label, before):
            return label


def _with_lowest(links: DataFrame, low: Column) -> DataFrame:
    """Add ``low``, an aggregate over the links of ``a``.

    The join is on a struct: the aggregate is then exchanged once more, and Spark can split the
    links of a node that a large share of them has.
    """
    lowest = links.groupBy("a").agg(low.alias("low")).select(F.struct("a").alias("of"), "low")
    return links.join(lowest, F.struct("a") == F.col("of"))


def components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: columns ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b``.  Alternates two rewrites until nothing changes:
    every node links its larger neighbours, then its smaller ones, to its smallest
    neighbour.  Components shrink to stars in a logarithmic number of passes.  Each pass
    is checkpointed, so lost executors cost one pass at most.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, state = links.checkpoint(), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_lowest(both, F.least(F.min("b"), F.col("a"))).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smaller = _with_lowest(larger, F.min("b")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = smaller.where("a > b").distinct().checkpoint()
