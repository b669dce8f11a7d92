"""Run one job from the command line.

    python -m monthpanel <job> <root> [--output PATH] [--show N]

The session comes from the environment (``spark-submit`` or a local default).
With ``--output`` the result is written as Parquet; otherwise ``--show``
rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from inspect import signature

from pyspark.sql import SparkSession

from monthpanel import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
        and list(signature(f).parameters)[:2] == ["spark", "root"] and n != "gold_window"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="monthpanel", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"monthpanel-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.root)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
