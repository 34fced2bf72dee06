"""Versioned state tables and stream plumbing shared by the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A table with one immutable version per micro-batch: ``<root>/v=<batch_id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        # Versions written by this object: the only ones it may remove.
        self._written: set[int] = set()

    def _versions(self) -> list[int]:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            m = VERSION.match(status.getPath().getName())
            if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(m.group(1)))
        return sorted(found)

    def before(self, batch_id: int) -> DataFrame:
        """The latest version written by a batch earlier than ``batch_id`` (empty if none)."""
        earlier = [v for v in self._versions() if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={earlier[-1]}")

    def latest(self) -> DataFrame:
        return self.before(1 << 62)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write the batch's version; only the one before it is still needed, should the batch run again."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
        for old in [v for v in self._versions() if v < batch_id][:-1]:
            if old in self._written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={old}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.remove(old)
        self._written.add(batch_id)


class BatchLog:
    """An append-only table written one folder per batch: ``<root>/batch=<id>``.

    A re-run batch overwrites its own folder; readers can exclude the batch
    being processed, so its own earlier partial output never counts.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []

    def _exists(self) -> bool:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return bool(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path))

    def read(self, before: int | None = None) -> DataFrame:
        from pyspark.sql import functions as F

        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(StructType.fromDDL(self.schema).add("batch", LongType())).parquet(self.root)
        if before is not None:
            df = df.where(F.col("batch") < F.lit(before))
        return df.drop("batch")

    def write(self, batch_id: int, df: DataFrame) -> None:
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/batch={batch_id}")


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    once: bool = True,
):
    """Run ``process`` on every micro-batch; with ``once``, process what has landed and stop."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(process)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
