"""Run any job from the command line: ``python -m crewmart JOB DATA_DIR [options]``."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from crewmart import jobs
from crewmart.session import build_session
from crewmart.storage.scratch import scratch_scope

# argparse settings keyed by the job parameter's type annotation. Other types are read as strings.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    datetime.date: {"type": datetime.date.fromisoformat},
    datetime.datetime: {"type": datetime.datetime.fromisoformat},
    datetime.datetime | None: {"type": datetime.datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}

_OPTION_HELP = {
    "warehouse_dir": "the warehouse to work on; without it, nothing is kept after the run",
    "stage_dir": "the folder of delivered files; without it, the table staged_file is read",
}


def find_jobs(package: ModuleType = jobs) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a package's job modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        if not module_info.ispkg:
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    jobs_by_name[name] = function
    return jobs_by_name


def build_parser(package: ModuleType = jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__.removesuffix(".jobs"))
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(package).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the delivered tables, or a warehouse"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        _spark, _data_dir, *options = inspect.signature(job).parameters.values()
        for option in options:
            flag = "--" + option.name.replace("_", "-")
            option_kwargs = _OPTION_KWARGS_BY_TYPE.get(option.annotation, {})
            help_text = _OPTION_HELP.get(option.name, "default: %(default)s")
            subparser.add_argument(
                flag, default=option.default, help=help_text, **option_kwargs
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(vars(args))
    job = options.pop("job")
    output = options.pop("output")
    with scratch_scope():
        result = job(spark, **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(40, truncate=40)


def main(package: ModuleType = jobs) -> None:
    args = build_parser(package).parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crewmart").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
