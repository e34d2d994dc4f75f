"""Command-line interface. See ``python -m flowsieve --help``."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from flowsieve.catalog import discover_queries
from flowsieve.plans import refresh
from flowsieve.plans.incremental import IncrementalRefresh
from flowsieve.plans.settings import RefreshSettings, parse_schema
from flowsieve.session import start_session
from flowsieve.sources.layers import FORMAT_OPTIONS
from flowsieve.streaming.jobs import STREAM_JOBS

log = logging.getLogger("flowsieve")

_PATH_OPTIONS = ("input", "bronze", "silver", "gold", "rejects")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return an exit code for schedulers: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flowsieve", description="Clean and analyse labelled network flows."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], description: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, stage in refresh.STAGES.items():
        _add_refresh_options(
            add_command(name, _run_stage, _get_docstring_summary(stage))
        )

    refresh_cmd = add_command(
        "refresh",
        _run_refresh,
        "Run ingest, transform and aggregate, retrying a failed stage.",
    )
    _add_refresh_options(refresh_cmd)
    refresh_cmd.add_argument("--retries", type=int, default=refresh.RETRIES)
    refresh_cmd.add_argument(
        "--pause-seconds", type=float, default=refresh.RETRY_DELAY_SECONDS
    )

    incremental = add_command(
        "incremental",
        _run_incremental,
        "Take in new CSV files and bring silver up to date.",
    )
    incremental.add_argument(
        "--landing",
        required=True,
        metavar="PATH",
        help="folder in which the CSV files arrive",
    )
    incremental.add_argument(
        "--root",
        required=True,
        metavar="PATH",
        help="folder for bronze, means and silver",
    )

    stream = add_command("stream", _run_stream, "Start or resume a streaming job.")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        metavar="PATH",
        help="folder in which the input files arrive",
    )
    stream.add_argument(
        "--root",
        required=True,
        metavar="PATH",
        help="folder for the job's tables and checkpoint",
    )
    stream.add_argument(
        "--export",
        metavar="PATH",
        help="Parquet flows to learn from, for the first start only",
    )
    stream.add_argument(
        "--horizon",
        help="such as '7 days': bound the job's state, and drop and count older messages",
    )
    stream.add_argument(
        "--once",
        action="store_true",
        help="stop after catching up with what has arrived",
    )

    add_command("list", _list_queries, "List the ready-made queries.")
    query = add_command(
        "query", _run_query, "Run a ready-made query over a folder of tables."
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, metavar="PATH", help="folder of Parquet tables"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result; without it, some rows are shown",
    )
    query.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    return parser


def _add_refresh_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        type=Path,
        help="TOML file of refresh settings, which the options override",
    )
    for name in _PATH_OPTIONS:
        parser.add_argument(f"--{name}", dest=f"{name}_path", metavar="PATH")
    parser.add_argument(
        "--schema", help="'standard', 'infer' (the default) or a DDL column list"
    )
    parser.add_argument(
        "--sampling-ratio",
        type=float,
        help="infer types from only this share of the CSV lines",
    )
    parser.add_argument(
        "--layer-format", choices=FORMAT_OPTIONS, help="format of bronze and silver"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _create_session(options: Namespace) -> SparkSession:
    return start_session(options.master, dict(options.conf or []))


def _load_settings(options: Namespace) -> RefreshSettings:
    settings = (
        RefreshSettings.from_toml(options.settings.read_text("utf-8"))
        if options.settings
        else RefreshSettings()
    )
    names = [
        *(f"{name}_path" for name in _PATH_OPTIONS),
        "sampling_ratio",
        "layer_format",
    ]
    overrides = {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }
    if options.schema:
        overrides["input_schema"] = parse_schema(options.schema)
    return replace(settings, **overrides)


def _run_stage(options: Namespace) -> None:
    refresh.STAGES[options.command](_create_session(options), _load_settings(options))


def _run_refresh(options: Namespace) -> None:
    attempts = refresh.scheduled_refresh(
        _create_session(options),
        _load_settings(options),
        options.retries,
        options.pause_seconds,
    )
    log.info("refresh complete, attempts per stage: %s", attempts)


def _run_incremental(options: Namespace) -> None:
    IncrementalRefresh(_create_session(options), options.landing, options.root).run()


def _run_stream(options: Namespace) -> None:
    job = STREAM_JOBS[options.job](
        _create_session(options), options.landing, options.root, options.horizon
    )
    if options.export:
        job.prepare(job.spark.read.parquet(options.export))
    if options.once:
        job.catch_up()
    else:
        job.run()


def _list_queries(_: Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:27}{_get_docstring_summary(query)}")


def _run_query(options: Namespace) -> None:
    result = discover_queries()[options.name](_create_session(options), options.data)
    if options.output:
        result.write.save(
            options.output, options.format, **FORMAT_OPTIONS[options.format]
        )
    else:
        result.show(truncate=40)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
