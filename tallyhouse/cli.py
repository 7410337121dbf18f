"""Run a job. Each job is a subcommand, and its parameters are the options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from tallyhouse.catalog import JobFunction, get_jobs
from tallyhouse.runtime.session import build_session

_PARAMETER_HELP = {
    "data_dir": "folder with the raw Parquet tables",
    "output_dir": "warehouse folder to publish to (default: a new one in spark.checkpoint.dir)",
    "warehouse_dir": "read the tables published here (default: derive them from the raw ones)",
}


def build_parser(
    available: Mapping[str, JobFunction] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (available or get_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder, not to the screen",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    available: Mapping[str, JobFunction] | None = None,
) -> None:
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _add_job_arguments(parser: argparse.ArgumentParser, job: JobFunction) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "spark":
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=_PARAMETER_HELP.get(name, "default: %(default)s"),
            **_get_argument_options(type_hints[name]),
        )


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if get_origin(annotation) is Mapping:
        return {"nargs": "+", "metavar": "NAME=VALUE", "action": _KeyValueAction}
    value_type = (get_args(annotation) or [annotation])[0]
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    nargs_option = {"nargs": "+"} if get_origin(annotation) is Sequence else {}
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        **nargs_option,
    }


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )
