"""Command-line interface. Each job's options are derived from its function signature."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from clickflow import catalog
from clickflow.session import build_session
from clickflow.storage import Folder
from clickflow.streaming.progress import logged_progress
from clickflow.streaming.runs import StreamRun, await_all, stop_requests

_ARGUMENT_PARSERS = {str: str, int: int, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickflow").setLevel(logging.INFO)
    spark = build_session(
        f"clickflow {options.name}", options.master, dict(options.conf)
    )
    options.command(spark, options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    run = StreamRun(
        spark,
        options.input,
        options.output,
        options.checkpoint,
        drain=options.drain,
        archived=options.archived,
        trigger_seconds=options.trigger_seconds,
        reader_options=dict(options.reader_option),
    )
    with logged_progress(spark):
        queries = options.job(run, **_get_job_arguments(options))
        with stop_requests() as is_stop_requested:
            await_all(queries, until=is_stop_requested)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    options.job(spark, **_get_job_arguments(options))


def _run_query(spark: SparkSession, options: Namespace) -> None:
    _save_or_show(options.job(spark, **_get_job_arguments(options)), options)


def _output_table(spark: SparkSession, options: Namespace) -> None:
    table = catalog.discover_tables()[options.name]
    output = Folder(spark, options.output)
    if not table.exists(output):
        raise SystemExit(f"there is no table {options.name} in {options.output}")
    _save_or_show(table.read(output), options)


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=60)


def _get_job_arguments(options: Namespace) -> dict[str, object]:
    return {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading ``SparkSession`` or ``StreamRun``."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_parser() -> ArgumentParser:
    session_parser = _build_session_parser()
    run_parser = _build_run_parser()
    result_parser = _build_result_parser()
    parser = ArgumentParser(
        prog="clickflow", description="Jobs over a shop's logs and sales."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, **kwargs
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    stream_parser = add_command(
        "stream", _run_stream, "Run a streaming job until it is stopped or drained."
    )
    _add_job_subcommands(stream_parser, catalog.streams(), [run_parser, session_parser])
    load_parser = add_command("load", _run_load, "Fill lasting tables in one go.")
    _add_job_subcommands(load_parser, catalog.discover_load_jobs(), [session_parser])
    query_parser = add_command(
        "query", _run_query, "Run a job over an archive for its result."
    )
    _add_job_subcommands(
        query_parser, catalog.queries(), [result_parser, session_parser]
    )
    table_parser = add_command(
        "table",
        _output_table,
        "Read a job's table.",
        parents=[result_parser, session_parser],
    )
    table_parser.add_argument(
        "name", choices=catalog.discover_tables(), metavar="NAME", help="%(choices)s"
    )
    table_parser.add_argument("--output", required=True, help="the job's output folder")
    return parser


def _add_job_subcommands(
    parser: ArgumentParser, jobs: Mapping[str, Callable], parents: list[ArgumentParser]
) -> None:
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0],
            description=description,
            parents=parents,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS[get_type_hints(job)[parameter.name]],
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )


def _build_session_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--master", help="default: that of spark-submit, or all local cores"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    return parser


def _build_run_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--input", required=True, help="the folder to watch, or Kafka brokers"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="the folder for the job's progress"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once the input is read"
    )
    parser.add_argument(
        "--archived", action="store_true", help="the input is archived Parquet"
    )
    parser.add_argument(
        "--trigger-seconds", type=float, default=0, help="time between batches"
    )
    _add_key_value_option(
        parser, "--reader-option", "for Spark's stream reader, such as pathGlobFilter"
    )
    return parser


def _build_result_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save", metavar="PATH", help="write all rows to this new Parquet folder"
    )
    output_group.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="print some rows"
    )
    return parser


def _add_key_value_option(options: ArgumentParser, flag: str, help_text: str) -> None:
    options.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
