"""Session helpers: a local session for tests and scripts, and the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "dispensary") -> SparkSession:
    """A local session configured the way the library expects to run.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    the session zone is pinned to UTC so that wall-clock timestamps never shift.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set on the SparkContext).  There is deliberately no fallback to a
    machine-local temporary folder: executors on other hosts could not see it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = jdir.get() if jdir.isDefined() else None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def intermediate_folder(spark: SparkSession) -> str:
    """A new folder for an intermediate table, removed at the end of an enclosing :func:`temporary_tables`."""
    path = fresh_folder(spark, "stage")
    made = _temporary.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables made in this block when it ends.

    For runs that write their result: a DataFrame that leaves the block must not read such a table.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
