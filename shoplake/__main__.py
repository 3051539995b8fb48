"""Command line: run one shoplake job.

    python -m shoplake list
    python -m shoplake JOB SOURCE_DIR [--out PATH] [--show N]
    python -m shoplake refresh LAKE_ROOT --as-of YYYY-MM-DD [--database lake]

JOB is any job of :mod:`shoplake.plans.jobs` (one per report); SOURCE_DIR
holds the landed line tables.  ``refresh`` runs bronze, silver and gold over
a standing lake whose landing trees sit under LAKE_ROOT.  Under spark-submit
the session comes from the submit configuration; ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .config import Lake
from .plans import jobs, layers


# Helpers of the jobs module that read or land inputs rather than report.
_HELPERS = {"order_lines", "event_lines", "land_feeds"}


# One layer of a standing lake, over what earlier runs stored.
LAYERS = {
    "bronze": lambda spark, lake, as_of: layers.build_bronze(spark, lake),
    "silver": lambda spark, lake, as_of: layers.build_silver(spark, lake),
    "gold": lambda spark, lake, as_of: layers.build_gold(spark, lake, as_of),
}


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if n not in _HELPERS
                  and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "source_dir"]
                  and not n.endswith("_of"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("path", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--as-of", help="run date for gold and refresh")
    parser.add_argument("--database", default="lake", help="catalog database for refresh")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(_job_names() + [*LAYERS, "refresh"]))
        return 0
    if not args.path:
        parser.error("a path is required")
    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    if args.job in ("gold", "refresh") and not args.as_of:
        parser.error(f"{args.job} needs --as-of")
    if args.job in LAYERS:
        result = LAYERS[args.job](spark, Lake(root=args.path), args.as_of)
    elif args.job == "refresh":
        result = layers.refresh(spark, Lake(root=args.path), args.as_of, database=args.database)
    elif args.job in _job_names():
        result = getattr(jobs, args.job)(spark, args.path)
    else:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
