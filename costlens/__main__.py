"""Command-line runner.

    python -m costlens run <job> --feeds <folder> --out <path>
    python -m costlens publish --feeds <folder> --out <folder>
    python -m costlens list

``run`` writes one job's result as Parquet; ``publish`` writes all long
statement tables partitioned by fiscal year and state. The session comes
from ``spark-submit`` settings when run there, else a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from costlens import jobs
from costlens.session import DEFAULT_CONF


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"] and name != "publish_statements"
    )


def session() -> SparkSession:
    builder = SparkSession.builder.appName("costlens")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="costlens")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="write one job's result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--feeds", required=True)
    run.add_argument("--out", required=True)
    pub = sub.add_parser("publish", help="write all statement tables partitioned by year and state")
    pub.add_argument("--feeds", required=True)
    pub.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = session()
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.feeds).write.mode("overwrite").parquet(args.out)
    else:
        jobs.publish_statements(spark, args.feeds, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
