"""Run any job from the command line: ``python -m tillwise JOB FOLDER [--option VALUE ...]``.

Each job's options are derived from its function signature.
"""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise import plans, streaming
from tillwise.session import build_session
from tillwise.sources.csv_files import sink_csv
from tillwise.sources.records import write_records
from tillwise.sources.tables import write_table

_WRITERS = {"parquet": write_table, "csv": sink_csv, "json": write_records}
_PARSERS = {
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}
_JOB_PARAMETERS = (["spark", "data_dir"], ["spark", "input_dir"])


def discover_jobs(
    modules: Iterable[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a session and a directory, by name."""
    modules = modules or (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] in _JOB_PARAMETERS
    }


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, dir_param, *options = inspect.signature(job).parameters.values()
    parser.add_argument(dir_param.name)
    for option in options:
        type_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if option.annotation is bool
            else {"type": _PARSERS.get(option.annotation, str)}
        )
        default_kwargs = (
            {"required": True}
            if option.default is option.empty
            else {"default": option.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{option.name.replace('_', '-')}", **type_kwargs, **default_kwargs
        )
    group = parser.add_argument_group("result")
    group.add_argument("--save", metavar="FOLDER", help="store the whole result there")
    group.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="how to store it"
    )
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="or else print it"
    )


def _build_parser(modules: Iterable[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Clean and analyse retail sales."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("`", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, modules: Iterable[ModuleType] = ()) -> None:
    """Run a job from ``modules`` (default: the retail jobs), then save or print its result."""
    args = vars(_build_parser(modules).parse_args(argv))
    job, save_dir, fmt, n_rows = (
        args.pop(name) for name in ("job", "save", "format", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)

    result = job(build_session(), **args)
    if save_dir:
        _WRITERS[fmt](result, save_dir)
    else:
        result.show(n_rows, truncate=40)
