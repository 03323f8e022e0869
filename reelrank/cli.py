"""Command-line interface: ``reelrank JOB --data FOLDER [--out FOLDER] [job options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import Job, discover_jobs
from reelrank.session import build_session
from reelrank.sources.formats import DataFormat
from reelrank.sources.lines import read_log_files, read_log_topic
from reelrank.sources.scratch import discard_scratch
from reelrank.sources.store import Store
from reelrank.streaming.runner import StreamSettings

# Job parameters with these type annotations are exposed as CLI options of the same name.
_OPTION_TYPES = {"int": int, "float": float, "str": str, "int | None": int}

# Maps each job parameter that takes a stream of lines to the flag for its file source.
_LINE_STREAM_FLAGS = {"log": "--log-files", "messages": "--message-files"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show the first rows of its result and clean up its scratch tables."""
    args = build_parser().parse_args(argv)
    spark = build_session(args.master, dict(args.conf))
    try:
        result_df = run_job(spark, args)
        if args.show:
            result_df.show(args.show, truncate=40)
    finally:
        discard_scratch(spark)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If ``--out`` is set and the job takes no ``out_dir``, publish the result under the job's name.
    """
    parameters = inspect.signature(args.job).parameters
    kwargs: dict[str, Any] = {
        name: getattr(args, name) for name in _get_option_types(args.job)
    }
    if "settings" in parameters:
        kwargs["settings"] = StreamSettings(
            args.follow, args.trigger_seconds, args.files_per_batch
        )
    for name in _LINE_STREAM_FLAGS.keys() & parameters.keys():
        if args.line_files:
            kwargs[name] = read_log_files(spark, args.line_files, args.files_per_batch)
        if args.kafka:
            kwargs[name] = read_log_topic(spark, dict(args.kafka))
    if "data_format" in parameters:
        kwargs["data_format"] = DataFormat(args.format, dict(args.option))
    if "out_dir" in parameters:
        return args.job(spark, args.data, args.out, **kwargs)
    result_df = args.job(spark, args.data, **kwargs)
    return (
        Store(spark, args.out).publish(args.job.__name__, result_df)
        if args.out
        else result_df
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="reelrank",
        description="Charts, recommendations and search for a movie rating site.",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _key_value,
        "metavar": "KEY=VALUE",
    }
    subparser.set_defaults(job=job)
    add = subparser.add_argument
    add(
        "--data",
        action="append",
        required=True,
        help="input folder; of several, the first wins",
    )
    add("--out", help="folder to publish tables in; without it, nothing is kept")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    add("--master", help="Spark master URL, unless spark-submit sets it")
    add("--conf", help="Spark setting", **key_value_kwargs)
    for name, option_type in _get_option_types(job).items():
        default = parameters[name].default
        add(
            f"--{name.replace('_', '-')}",
            type=option_type,
            default=default,
            help=f"default: {default}",
        )
    if "settings" in parameters:
        default_interval = StreamSettings().trigger_seconds
        add("--follow", action="store_true", help="keep running and wait for new input")
        add(
            "--trigger-seconds",
            type=float,
            default=default_interval,
            help=f"with --follow (default: {default_interval})",
        )
        add("--files-per-batch", type=int, help="most input files in one micro-batch")
    for name in _LINE_STREAM_FLAGS.keys() & parameters.keys():
        add_exclusive = subparser.add_mutually_exclusive_group().add_argument
        add_exclusive(
            _LINE_STREAM_FLAGS[name],
            dest="line_files",
            metavar="FOLDER",
            help=f"read the {name} from files",
        )
        add_exclusive(
            "--kafka",
            help=f"read the {name} from Kafka, with this option",
            **key_value_kwargs,
        )
    if "data_format" in parameters:
        add(
            "--format",
            default="parquet",
            help="file format or connector to write (default: parquet)",
        )
        add(
            "--option",
            help="option of that format; {table} stands for a table's name",
            **key_value_kwargs,
        )


def _get_option_types(job: Job) -> dict[str, type]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: _OPTION_TYPES[p.annotation]
        for p in parameters
        if p.annotation in _OPTION_TYPES
    }


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
