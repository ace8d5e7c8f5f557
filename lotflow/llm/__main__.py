"""Run one corpus plan over a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotflow.llm import plans


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lotflow.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in inspect.getmembers(plans, inspect.isfunction):
        if plan.__module__ == plans.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=plan.__doc__, description=plan.__doc__
            )
            subparser.add_argument(
                "data_dir",
                help="the folder with the documents, labels and benchmark tables",
            )
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("lotflow").getOrCreate()
    args.plan(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
