"""Run one job from the command line.

    python -m pitwall list
    python -m pitwall <job> <dataset_root> [--out PATH] [--format parquet|csv] [--show N]

The job's result is written to ``--out`` (Parquet by default) or shown.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = (
    "pitwall.plans.entries",
    "pitwall.plans.profiles",
    "pitwall.plans.splits",
    "pitwall.plans.timing",
    "pitwall.plans.ingest",
    "pitwall.plans.models",
    "pitwall.plans.scoring",
    "pitwall.plans.seasons",
    "pitwall.plans.race_laps",
    "pitwall.plans.reconciliation",
    "pitwall.plans.backtest",
    "pitwall.streaming.jobs",
)


def discover_jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the job modules, by name."""
    jobs = {}
    for mod_name in JOB_MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                jobs[attr[: -len("_job")]] = getattr(mod, attr)
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("job")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = discover_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.root:
        parser.error("unknown job or missing dataset root; try: python -m pitwall list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pitwall-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.root)
    if args.out:
        from pitwall.sources.csv import write_csv

        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
