"""Command-line interface: ``python -m gaugelake COMMAND ...``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import SparkSession

from gaugelake.plans.export import export_wide
from gaugelake.plans.intake import LoadRefused
from gaugelake.plans.load import load_folder
from gaugelake.plans.maintenance import archive_expired_readings
from gaugelake.session import build_session
from gaugelake.settings import (
    ALLOWED_VALUES,
    DEFAULT_ENCODINGS,
    DEFAULT_NAME_PATTERNS,
    SKIP_FAULTS,
    LoadSettings,
)
from gaugelake.sources.location import Location
from gaugelake.sources.store import ReadingStore
from gaugelake.streaming.loads import FileArrivalLog, load_arriving_files
from gaugelake.streaming.runner import start

CHOICE_HELP = {
    "last_column": "drop: always drop an export's last column; auto: only if the header doesn't name it",
    "keep": "which of a batch's readings for one time and item survives",
    "on_fault": "whether a corrupt archive or faulty line refuses the load or is quarantined",
}


def _build_load_settings(options: argparse.Namespace) -> LoadSettings:
    settings_kwargs = {
        name: getattr(options, name)
        for name in (*ALLOWED_VALUES, "recursive", "any_suffix")
    }
    return LoadSettings(
        tuple(options.patterns), tuple(options.encodings), **settings_kwargs
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a folder of CSV exports and ZIP archives into a store."""
    dirs = (options.input_dir, options.store_dir)
    load_kwargs = {
        name: getattr(options, name)
        for name in ("created_at", "quarantine_dir", "value_type", "misfits_dir")
    }
    load_folder(spark, *dirs, _build_load_settings(options), **load_kwargs)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the files that have arrived since the last run, once or at an interval."""
    arrival_log = FileArrivalLog(
        spark, options.input_dir, Location.of(options.checkpoint_dir) / "arrivals"
    )
    arrival_log.look()
    job = load_arriving_files(
        arrival_log.stream(),
        options.store_dir,
        options.quarantine_dir,
        _build_load_settings(options),
    )
    query = start(spark, job, options.checkpoint_dir, options.every)
    while options.every and not query.awaitTermination(
        pd.Timedelta(options.every).total_seconds()
    ):
        arrival_log.look()
    query.awaitTermination()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite a store as few sorted files with one row per time and item."""
    ReadingStore(spark, options.store_dir).compact()


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old readings to an archive store."""
    archive_expired_readings(
        ReadingStore(spark, options.store_dir),
        ReadingStore(spark, options.archive_dir),
        options.before,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a store back as wide CSV exports."""
    export_wide(ReadingStore(spark, options.store_dir).read(), options.output_dir)


def _add_load_options(
    subparser: argparse.ArgumentParser, defaults: LoadSettings
) -> None:
    subparser.add_argument(
        "--patterns",
        nargs="+",
        default=DEFAULT_NAME_PATTERNS,
        help="texts to find in names",
    )
    subparser.add_argument(
        "--encodings",
        nargs="+",
        default=DEFAULT_ENCODINGS,
        help="encodings, in the order to try",
    )
    subparser.add_argument(
        "--recursive", action="store_true", help="read subfolders too"
    )
    subparser.add_argument(
        "--any-suffix",
        action="store_true",
        help="read every matching file as a CSV export",
    )
    for name, choices in ALLOWED_VALUES.items():
        flag = f"--{name.replace('_', '-')}"
        subparser.add_argument(
            flag,
            choices=choices,
            default=getattr(defaults, name),
            help=CHOICE_HELP[name],
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugelake", description="Keep a Parquet store of data-logger readings."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *dir_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        return subparser

    load_parser = add_command("load", _run_load, "input_dir", "store_dir")
    _add_load_options(load_parser, LoadSettings())
    load_parser.add_argument(
        "--created-at", help="the load's stamp; the present time in UTC by default"
    )
    load_parser.add_argument(
        "--quarantine-dir", help="where to write the table of faults"
    )
    load_parser.add_argument(
        "--value-type", help="the Spark type of a new store's values; text by default"
    )
    load_parser.add_argument(
        "--misfits-dir",
        help="where to write the readings that aren't of the store's type",
    )

    watch_parser = add_command(
        "watch",
        _run_watch,
        "input_dir",
        "store_dir",
        "checkpoint_dir",
        "quarantine_dir",
    )
    _add_load_options(watch_parser, SKIP_FAULTS)
    watch_parser.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '1 hour'",
    )

    add_command("compact", _run_compact, "store_dir")
    expire_parser = add_command("expire", _run_expire, "store_dir", "archive_dir")
    expire_parser.add_argument(
        "--before",
        type=datetime.fromisoformat,
        required=True,
        help="the first time to keep",
    )
    add_command("export", _run_export, "store_dir", "output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a load was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except LoadRefused as error:
        print(error, file=sys.stderr)
        return 1
    return 0
