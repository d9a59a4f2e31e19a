"""Command-line interface for running the full study or a single built-in query."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from footfall import queries
from footfall.plans.study import run_study
from footfall.runtime import session_builder
from footfall.settings import Settings
from footfall.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    query_registry = discover_queries()
    args = _build_parser(query_registry).parse_args(argv)
    if args.command == "list":
        for name, query in query_registry.items():
            print(f"{name:26}{query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    if args.command == "study":
        result_df = run_study(
            spark, args.input, args.output, Settings(**dict(args.set))
        ).summary
    else:
        result_df = query_registry[args.name](spark, args.tables)
        if args.output:
            result_df = write_table(result_df, args.output, args.name)
    result_df.show(truncate=False)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `footfall.queries` modules, keyed by name."""
    query_registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            query_registry |= {
                name: f
                for name, f in functions
                if f.__module__ == module.name and name[0] != "_"
            }
    return dict(sorted(query_registry.items()))


def _build_parser(query_registry: dict[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Shop visitor analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    study_parser = subparsers.add_parser(
        "study", help="segment visitors and compare purchase models"
    )
    study_parser.add_argument("input", help="a folder of event CSV files")
    study_parser.add_argument("output", help="the folder for tables and reports")
    study_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=JSON",
        help="change a setting, as in bot_threshold=400 or cluster_counts=[3,4,5]",
    )

    query_parser = subparsers.add_parser("query", help="run one ready-made query")
    query_parser.add_argument(
        "name", choices=query_registry, metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument(
        "tables", help="the folder that holds the standard Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="a folder to write the result to, as NAME.parquet"
    )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name not in {field.name for field in fields(Settings)}:
        raise argparse.ArgumentTypeError(f"there is no setting {name!r}")
    return name, json.loads(value)
