"""Run one job from the command line and write its result as Parquet.

    python -m placelink linkage.restaurant_mart s3a://bucket/tables s3a://bucket/out/mart

The job is ``placelink.plans.<module>.<function>``, called with the session
and the tables folder. The session comes from ``spark-submit`` (or a local
one); the library sets no session options of its own.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="placelink", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under placelink.plans, e.g. linkage.restaurant_mart")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"placelink.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"placelink {args.job}").getOrCreate()
    job(spark, args.tables).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
