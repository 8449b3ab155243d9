"""Run one job from the command line.

    python -m tidemark behavior.hot_items /data/tables --out /data/out/hot_items
    python -m tidemark sensors.group_sum /data/tables --show 20

The job is ``tidemark.plans.<family>.<job>``, called with the session and the folder of
input tables; its result is written as Parquet to ``--out`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tidemark.session import build_session, configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run one tidemark job.")
    parser.add_argument("job", help="family.job, for example behavior.hot_items")
    parser.add_argument("root", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; spark-submit's when omitted")
    args = parser.parse_args(argv)
    family, _, name = args.job.partition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{family}"), name)
    if args.master:
        spark = build_session(args.master)
    else:
        # under spark-submit the cluster names the master
        spark = configure(SparkSession.builder.appName("tidemark").getOrCreate())
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
