"""Run one named job from the command line.

    python -m dispensary JOB TABLES_DIR [--out PATH] [--rows N] [--local]

Reads the Parquet tables in TABLES_DIR, runs the job and either writes its
result to PATH as Parquet or prints the first N rows.  The session comes from
``spark-submit`` settings, or with ``--local`` from
:func:`dispensary.session.local_session`.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dispensary import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dispensary", description="Run one named job over a folder of tables.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--local", action="store_true", help="run in a local session with the library's settings")
    args = parser.parse_args(argv)

    if args.local:
        from dispensary.session import local_session

        spark = local_session(app=f"dispensary {args.job}")
    else:
        spark = SparkSession.builder.appName(f"dispensary {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
