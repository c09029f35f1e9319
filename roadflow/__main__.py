"""Run one roadflow job on a delivery folder.

    python -m roadflow --list
    python -m roadflow volume_by_weather /data/deliveries/2025-06
    python -m roadflow star_join_enriched /data/deliveries/2025-06 --output /data/out/enriched

Without ``--output`` the first rows are printed; with it the result is written as
Parquet. Use ``spark-submit -m roadflow ...`` or set ``PYSPARK_SUBMIT_ARGS`` to run on a
cluster; ``spark.checkpoint.dir`` must then name a shared folder.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from roadflow.plans import message_jobs, quality_jobs, report_jobs, warehouse_jobs
    from roadflow.streaming import jobs as stream_jobs

    found = {}
    for module in (warehouse_jobs, report_jobs, quality_jobs, message_jobs, stream_jobs):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadflow", description="Run a roadflow job on a delivery folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder holding the source tables as Parquet")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.source:
        parser.error(f"unknown job {args.job!r} or missing source folder")
    spark = SparkSession.builder.appName(f"roadflow-{args.job}").getOrCreate()
    result = available[args.job](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
