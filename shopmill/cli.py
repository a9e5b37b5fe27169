"""Command-line interface: ``populate``, ``append``, ``sql`` and one subcommand per built-in job.

Job options are generated from function signatures, which keeps the CLI in sync with the library.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shopmill import plans, streaming
from shopmill.plans.load_text import append_file
from shopmill.plans.populate import populate
from shopmill.schema import STORED_TABLES, TABLES
from shopmill.session import build_session
from shopmill.sources.store import Store, read_shop

log = logging.getLogger(__name__)

PROFILE_ENV_VAR = "SHOPMILL_PROFILE"

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs.items()))


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the functions defined in ``module`` that take ``spark, data_dir`` first, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


class CommandRegistry:
    """Registers subcommands on an argparse ``parser``."""

    def __init__(self, program: str, description: str):
        self.parser = argparse.ArgumentParser(prog=program, description=description)
        self._known = self.parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, run: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = self._known.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=run)
        return subparser

    def add_jobs(self, jobs: Mapping[str, Job]) -> None:
        for name, job in jobs.items():
            subparser = self.add(name, partial(_run_job, job), job)
            _add_io_arguments(subparser)
            _add_options_from_signature(subparser, job, after="data_dir")


def build_parser() -> argparse.ArgumentParser:
    registry = CommandRegistry("shopmill", "Data jobs for an online shop.")

    subparser = registry.add("populate", _populate, _populate)
    subparser.add_argument("store_dir", help="the store; it is created if need be")
    subparser.add_argument(
        "--profile",
        default=os.environ.get(PROFILE_ENV_VAR),
        help=f"small, medium or large (default: ${PROFILE_ENV_VAR}, or else small)",
    )
    _add_options_from_signature(subparser, populate, after="profile")

    subparser = registry.add("append", _append, append_file)
    subparser.add_argument("store_dir", help="the store; it is created if need be")
    subparser.add_argument("table", choices=[table.name for table in STORED_TABLES])
    subparser.add_argument("path", help="a file or folder of tab-separated text")
    _add_options_from_signature(subparser, append_file, after="path")

    subparser = registry.add("sql", _sql, _sql)
    _add_io_arguments(subparser)
    subparser.add_argument("query")

    registry.add_jobs(find_jobs())
    return registry.parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = vars((parser or build_parser()).parse_args(argv))
    command = options.pop("command")
    run = options.pop("run")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shopmill").setLevel(logging.INFO)
    if "as_of" in options:
        log.info("running %s as of %s", command, options["as_of"].isoformat())
    try:
        run(build_session(f"shopmill {command}"), **options)
    except Exception:
        log.exception("%s failed", command)
        return 1
    return 0


def _populate(spark: SparkSession, store_dir: str, **options) -> None:
    """Populate a store with synthetic data; all tables scale with the number of users."""
    report = populate(Store(spark, store_dir), **options).report
    for table, row_count in report.rows.items():
        print(f"{table:<12}{row_count:>16,}")
    print(report)


def _append(spark: SparkSession, store_dir: str, table: str, **options) -> None:
    appended_df = append_file(Store(spark, store_dir), TABLES[table], **options)
    print(f"added {appended_df.count():,} rows to {table}")


def _sql(spark: SparkSession, data_dir: str, query: str, save: str | None) -> None:
    """Run a Spark SQL query on the tables of a folder or store."""
    read_shop(spark, data_dir).create_views()
    _save_or_show(spark.sql(query), save)


def _run_job(
    job: Job, spark: SparkSession, data_dir: str, save: str | None, **options
) -> None:
    _save_or_show(job(spark, data_dir, **options), save)


def _save_or_show(df: DataFrame, save: str | None) -> None:
    if save:
        df.write.parquet(save)
    else:
        df.show(truncate=False)


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )


def _add_options_from_signature(
    parser: argparse.ArgumentParser, function: Callable, after: str
) -> None:
    """Add a CLI option for each parameter of ``function`` following the one named by ``after``."""
    hints = typing.get_type_hints(function)
    parameters = inspect.signature(function).parameters
    for name, parameter in list(parameters.items())[
        list(parameters).index(after) + 1 :
    ]:
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        arg_type = (typing.get_args(hint) or [hint])[0]
        if name == "as_of":
            kwargs = {"default": datetime.now(), "help": "default: now"}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)s"}
        if arg_type is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        else:
            kwargs["type"] = (
                arg_type.fromisoformat if issubclass(arg_type, date) else arg_type
            )
            kwargs["nargs"] = "+" if typing.get_origin(hint) is Sequence else None
        parser.add_argument(flag, **kwargs)
