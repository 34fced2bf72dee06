"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads a file stream, processes each micro-batch in ``foreachBatch``
and keeps its state as versioned tables next to Spark's checkpoint, one
version per batch id.  A batch reads the latest version written by an earlier
batch and overwrites its own, so when Spark re-runs a batch after a failure
(same batch id, same files) the result is the same: a restart neither loses
nor recounts rows.
"""
