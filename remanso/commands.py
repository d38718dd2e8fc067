"""Build command-line interfaces from function signatures.

Each job is a function whose first parameter is the SparkSession. Other parameters become positional arguments,
or options if they have a default. A `connection` parameter expands into the database connection settings.
"""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from remanso.session import build_session
from remanso.sources.database import Database

_MAX_PREVIEW_ROWS = 100
_CONNECTION_PARAMETERS = list(
    inspect.signature(Database.of_session).parameters.values()
)[1:]

Job = Callable[..., DataFrame | None]


class CommandLine:
    """A CLI with one subcommand per registered job."""

    def __init__(self, program: str, description: str):
        self._program = program
        self._description = description
        self._jobs: dict[str, Job] = {}

    def job(self, function: Job) -> Job:
        """Register a function as a subcommand."""
        self._jobs[function.__name__.replace("_", "-")] = function
        return function

    def main(
        self, argv: Sequence[str] | None = None, spark: SparkSession | None = None
    ) -> None:
        """Parse the arguments and run the selected job, creating a SparkSession if none is given."""
        args = vars(self._parser().parse_args(argv))
        job_name = args.pop("job")
        save_path = args.pop("save", None)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("remanso").setLevel(logging.INFO)
        spark = spark or build_session(f"{self._program} {job_name}")
        if "connection" in inspect.signature(self._jobs[job_name]).parameters:
            connection_options = {
                param.name: args.pop(param.name) for param in _CONNECTION_PARAMETERS
            }
            args["connection"] = Database.of_session(spark, **connection_options)
        result = self._jobs[job_name](spark, **args)
        if save_path:
            result.write.parquet(save_path)
        elif result is not None:
            result.show(_MAX_PREVIEW_ROWS, truncate=False)

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self._program, description=self._description
        )
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
        for name, function in self._jobs.items():
            _add_job_arguments(
                subparsers.add_parser(
                    name, help=function.__doc__, description=function.__doc__
                ),
                function,
            )
        return parser


def _add_job_arguments(parser: argparse.ArgumentParser, function: Job) -> None:
    signature = inspect.signature(function)
    for param in list(signature.parameters.values())[1:]:
        _add_parameter(parser, param)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write all rows as Parquet instead of showing some",
        )


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
    converter = (
        datetime.date.fromisoformat if param_type is datetime.date else param_type
    )
    option = "--" + param.name.replace("_", "-")
    if param_type is Database:
        for connection_param in _CONNECTION_PARAMETERS:
            _add_parameter(parser, connection_param)
    elif param_type is bool:
        parser.add_argument(option, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(param.name, type=converter)
    else:
        parser.add_argument(
            option, type=converter, default=param.default, help="default: %(default)s"
        )
