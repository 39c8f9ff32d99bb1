"""Command-line interface: `hirestrata GROUP NAME [options]`.

Each command maps to a library function (see `hirestrata.commands`), and its options are that function's parameters.
The lakehouse and its layers are resolved from `--lake`; any other DataFrame argument is passed as a path.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from inspect import Parameter
from typing import get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirestrata.commands import GROUPS
from hirestrata.schemas import (
    BRONZE_SCHEMA,
    SKILL_TERMS_SCHEMA,
    TITLE_RULES_SCHEMA,
    TRACKED_COMPANIES_SCHEMA,
)
from hirestrata.session import build_session
from hirestrata.sources.inputs import read_csv_list
from hirestrata.sources.lakehouse import DEFAULT_NAME, LAYERS, Lakehouse
from hirestrata.sources.landing import read_landing, stream_landing

DEFAULT_SHOW_ROWS = 20
OUTPUT_FORMATS = ("parquet", "csv", "json")
# Parameters that also accept a CSV file, mapped to the file's schema.
CSV_LISTS = {
    "tracked": TRACKED_COMPANIES_SCHEMA,
    "rules": TITLE_RULES_SCHEMA,
    "skill_terms": SKILL_TERMS_SCHEMA,
}
# Spark's defaults would trim names and escape quotes in a way that spreadsheets and dashboards cannot parse.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hirestrata").setLevel(logging.INFO)
    result = options.function(
        **_resolve_arguments(build_session(options.master), options)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.format(options.format).options(**_CSV_OPTIONS).save(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand for each function in `GROUPS`."""
    parser = argparse.ArgumentParser(
        "hirestrata", description="Hiring signals from job postings, on Apache Spark."
    )
    group_parsers = parser.add_subparsers(dest="group", required=True)
    for group, (summary, functions) in GROUPS.items():
        command_parsers = group_parsers.add_parser(group, help=summary).add_subparsers(
            metavar="NAME", required=True
        )
        for name, function in functions.items():
            description = inspect.getdoc(function)
            first_line = description.splitlines()[0].replace("%", "%%")
            _add_options(
                command_parsers.add_parser(
                    name, help=first_line, description=description
                ),
                function,
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function, lake=None)
    signature = inspect.signature(function, eval_str=True)
    parameters = signature.parameters.values()
    if any(map(_is_lakehouse_param, parameters)):
        parser.add_argument(
            "--lake",
            required=True,
            metavar="FOLDER",
            help="the lakehouse's root folder",
        )
        parser.add_argument(
            "--lake-name",
            default=DEFAULT_NAME,
            help="the prefix of its namespaces in the catalog",
        )
    for parameter in parameters:
        if parameter.annotation is not SparkSession and not _is_lakehouse_param(
            parameter
        ):
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_get_argparse_kwargs(parameter),
            )
    if "pages" in signature.parameters:
        parser.add_argument(
            "--run-ids",
            type=int,
            nargs="+",
            help="read only these runs of the landing folder",
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="how many rows to print"
        )
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write all rows to this new folder instead",
        )
        parser.add_argument(
            "--format", choices=OUTPUT_FORMATS, default=OUTPUT_FORMATS[0]
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )


def _get_argparse_kwargs(parameter: Parameter) -> dict:
    kwargs = (
        {"required": True}
        if parameter.default is Parameter.empty
        else {"default": parameter.default}
    )
    if parameter.name in CSV_LISTS:
        return kwargs | {
            "metavar": "PATH",
            "help": f"Parquet or .csv: {', '.join(CSV_LISTS[parameter.name].names)}",
        }
    if _is_dataframe_param(parameter):
        return kwargs | {
            "metavar": "PATH",
            "help": "landing folder" if parameter.name == "pages" else "Parquet files",
        }
    if get_origin(parameter.annotation) is Iterable:
        return kwargs | {"nargs": "+"}
    return kwargs | {
        "type": parameter.annotation if parameter.annotation in (int, float) else str
    }


def _resolve_arguments(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    lake = options.lake and Lakehouse(spark, options.lake, options.lake_name)

    def resolve_value(parameter: Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        if _is_lakehouse_param(parameter):
            return (
                getattr(lake, parameter.name).read()
                if _is_dataframe_param(parameter)
                else lake
            )
        value = getattr(options, parameter.name)
        return (
            _read_input(spark, parameter.name, value, options)
            if _is_dataframe_param(parameter) and value
            else value
        )

    parameters = inspect.signature(options.function, eval_str=True).parameters
    return {name: resolve_value(parameter) for name, parameter in parameters.items()}


def _read_input(
    spark: SparkSession, name: str, path: str, options: argparse.Namespace
) -> DataFrame:
    is_streaming = options.group == "stream"
    if name in CSV_LISTS and path.endswith(".csv"):
        return read_csv_list(spark, path, CSV_LISTS[name])
    if name != "pages":
        return (
            spark.readStream.schema(BRONZE_SCHEMA).parquet(path)
            if is_streaming
            else spark.read.parquet(path)
        )
    pages = stream_landing(spark, path) if is_streaming else read_landing(spark, path)
    return (
        pages.filter(F.col("run_id").isin(options.run_ids))
        if options.run_ids
        else pages
    )


def _is_dataframe_param(parameter: Parameter) -> bool:
    return parameter.annotation in (DataFrame, DataFrame | None)


def _is_lakehouse_param(parameter: Parameter) -> bool:
    return parameter.annotation is Lakehouse or (
        parameter.annotation is DataFrame and parameter.name in LAYERS
    )
