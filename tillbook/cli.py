"""Command-line interface: ``python -m tillbook JOB DATA_DIR [options]``."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from tillbook.catalog import Job, discover_jobs
from tillbook.session import build_session
from tillbook.sources.schemas import InputError
from tillbook.sources.sinks import overwrite_table
from tillbook.sources.workspace import resolve_output_folder


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job from ``offered``, write its result to the output directory and print a preview."""
    offered = offered or discover_jobs()
    args = _build_parser(offered).parse_args(argv)
    job = offered[args.job]
    spark = build_session(f"tillbook {args.job}")
    job_kwargs = {
        name: _resolve_setting(name, value, args)
        for name, value in _get_job_defaults(job).items()
    }
    output_dir = resolve_output_folder(spark, args.output, args.job)
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result_df = job(spark, args.data_dir, output_dir=output_dir, **job_kwargs)
        else:
            result_df = overwrite_table(
                job(spark, args.data_dir, **job_kwargs), output_dir, args.job
            )
    except (InputError, FileExistsError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    result_df.show(args.show, truncate=40)
    print(f"Output is in {output_dir}")
    return 0


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the source tables"
        )
        subparser.add_argument(
            "--output", help="default: a new folder under spark.checkpoint.dir"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print; default: 20"
        )
        for param_name, default in _get_job_defaults(job).items():
            fields = (
                _get_option_fields(default)
                if is_dataclass(default)
                else {param_name: default}
            )
            for field, value in fields.items():
                flag = "--" + field.replace("_", "-")
                help_text = f"default: {value}"
                subparser.add_argument(
                    flag, type=type(value), default=value, help=help_text
                )
    return parser


def _get_job_defaults(job: Job) -> dict[str, Any]:
    """Return the job's parameter defaults by name, excluding ``None`` defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default not in (p.empty, None)}


def _get_option_fields(config: Any) -> dict[str, Any]:
    """Return a dataclass's numeric and string fields, which can be exposed as CLI options."""
    fields = asdict(config).items()
    return {
        name: value for name, value in fields if isinstance(value, int | float | str)
    }


def _resolve_setting(param_name: str, default: Any, args: argparse.Namespace) -> Any:
    if is_dataclass(default):
        return replace(
            default,
            **{name: getattr(args, name) for name in _get_option_fields(default)},
        )
    return getattr(args, param_name)
