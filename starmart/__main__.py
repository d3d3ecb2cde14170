"""Command line.

``python -m starmart <job> <staging_dir> [--show N] [--out PATH]`` runs one job of
``starmart.jobs`` over a folder of staged tables and prints its first rows, or writes the whole
result as Parquet with ``--out``.  ``python -m starmart --list`` lists the jobs.

``python -m starmart full_refresh <csv_dir> --out <root>`` is the scheduled refresh: it lands the
nine raw CSV files, builds, audits and publishes the warehouse, reconciles, and writes both
reports under ``<root>``, printing the status of each step.  It is safe to rerun.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starmart.jobs import JOBS
from starmart.plans.refresh import full_refresh
from starmart.session import configure


def main() -> None:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("staging_dir", nargs="?", help="folder of staged <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the full result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, "full_refresh"])))
        return
    spark = configure(SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate())
    if args.job == "full_refresh":
        if not args.out:
            parser.error("full_refresh needs --out <root>")
        steps = full_refresh(spark, args.staging_dir, args.out)
        steps.show(truncate=False)
        if any(r.status != "ok" for r in steps.collect()):
            raise SystemExit(1)
        return
    df = JOBS[args.job](spark, args.staging_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
