"""Run one query as a batch job and write its result.

    python -m riverbed clickstream.hot_items_topn --root /data/tables --out /data/out/hot_items
    spark-submit --py-files riverbed.zip -m riverbed ...   (or python -m riverbed on a node with pyspark)

The query is named as ``<module>.<function>`` inside ``riverbed.plans``; it
reads its tables from ``--root`` and the result is written as Parquet (or
JSON, CSV) under ``--out``. ``--show N`` prints rows instead of writing.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from riverbed.session import use_utc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riverbed", description="Run a riverbed query over a folder of Parquet tables.")
    parser.add_argument("query", help="<module>.<function> in riverbed.plans, e.g. clickstream.hot_items_topn")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.query.rpartition(".")
    func = getattr(importlib.import_module(f"riverbed.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"riverbed {args.query}").config("spark.ui.enabled", "false").getOrCreate()
    use_utc(spark)
    result = func(spark, args.root)
    if args.show:
        result.show(args.show, truncate=False)
        return
    if not args.out:
        parser.error("--out is required unless --show is given")
    result.write.mode(args.mode).format(args.format).save(args.out)


if __name__ == "__main__":
    main()
