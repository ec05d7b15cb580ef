"""Command-line interface: ``python -m tillcast <job> --data <folder>``. Job keyword arguments become CLI options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillcast import plans, streaming
from tillcast.session import start_session


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the batch and streaming modules with the signature ``job(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, master, settings, output_path = (
        options.pop(key) for key in ("job", "master", "conf", "save")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    spark = start_session(
        f"tillcast {name}", master, dict(setting.split("=", 1) for setting in settings)
    )
    result = jobs[name](spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail demand analytics and forecasting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument("--master", help="Spark master, such as local[8]")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "out_dir":
                subparser.add_argument(
                    "--out", dest="out_dir", help="folder for the job's outputs"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is False:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = str if isinstance(default, str) else json.loads
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {json.dumps(default)}"
        )
