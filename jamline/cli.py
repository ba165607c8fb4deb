"""Command-line interface: export a training set from CSV files, run a named job, or stream from an input directory."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from jamline.catalog import discover_jobs, prepare_job
from jamline.functions.features import FEATURES, TIME_AND_WEATHER
from jamline.functions.lines import LAYOUTS
from jamline.models.week_rates import WeeklyJamRateModel
from jamline.plans.accounting import (
    DEFAULT_MAX_LOSS_RATIO,
    LossThresholdExceededError,
    export_with_metrics,
)
from jamline.plans.inputs import PREVIEW_ROWS, first_covered, first_joined
from jamline.settings import ExportSettings, SettingError
from jamline.sources.csv_files import read_csv_inputs, read_top_speeds, watch_readings
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import write_table
from jamline.sources.tables import DEFAULT_BATCH_BYTES, watch_feed
from jamline.sources.training_text import timestamped_path
from jamline.sources.versioned import VersionedTable
from jamline.streaming.alerts import JamAlerts
from jamline.streaming.batches import run_available_now
from jamline.streaming.export import StreamingExport
from jamline.streaming.lateness import ArrivalMonitor
from jamline.streaming.scoring import StreamingScorer
from jamline.streaming.sensor_state import SensorState
from jamline.streaming.validation import UploadValidator
from jamline.streaming.windows import JamWindows

EXIT_INVALID_INPUT = 2
EXIT_TOO_MANY_DROPPED = 3

# Streaming job name -> (job class, source stream reader, lookup table reader or None).
_WATCHERS = {
    "uploads": (UploadValidator, watch_readings, None),
    "arrivals": (ArrivalMonitor, watch_feed, None),
    "export": (StreamingExport, watch_feed, read_top_speeds),
    "windows": (JamWindows, watch_feed, read_top_speeds),
    "sensors": (SensorState, watch_feed, read_top_speeds),
    "alerts": (JamAlerts, watch_feed, read_top_speeds),
    "scores": (StreamingScorer, watch_feed, WeeklyJamRateModel),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code.

    The code is 0 on success, 2 for an invalid parameter or path, and 3 if too many readings were dropped.
    """
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (SettingError, FileExistsError, FileNotFoundError) as error:
        print(f"jamline: {error}", file=sys.stderr)
        return EXIT_INVALID_INPUT
    except LossThresholdExceededError as error:
        print(f"jamline: {error}", file=sys.stderr)
        return EXIT_TOO_MANY_DROPPED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jamline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    inputs_parser = argparse.ArgumentParser(add_help=False)
    inputs_parser.add_argument(
        "readings", help="file, folder or glob of headerless CSV readings"
    )
    inputs_parser.add_argument(
        "top_speeds", help="headerless CSV list of sensor id and top speed"
    )

    export = subparsers.add_parser(
        "export", parents=[inputs_parser], help="write a training set"
    )
    export.add_argument("target", help="a folder that does not exist yet")
    export.add_argument(
        "jam_factor",
        help="share of the top speed below which traffic is a jam, in (0, 1]",
    )
    export.add_argument(
        "features", help=f"names between semicolons, out of {', '.join(FEATURES)}"
    )
    export.add_argument(
        "start", nargs="?", help="first time to export, such as 2012-01-01T00:00:00"
    )
    export.add_argument(
        "end", nargs="?", help="last time to export; 2009 to 2014 unless both are given"
    )
    export.add_argument(
        "--stamp", action="store_true", help="append the run time to the target"
    )
    export.add_argument(
        "--strict",
        action="store_true",
        help="fail on a reading that cannot be labelled",
    )
    export.add_argument(
        "--max-lost",
        type=float,
        default=DEFAULT_MAX_LOSS_RATIO,
        help="fail beyond this share of such ones",
    )
    export.add_argument("--layout", choices=list(LAYOUTS), default="compact")
    export.add_argument(
        "--zone",
        default="UTC",
        help="time zone of the sensors, for the feature timestamp",
    )
    export.set_defaults(command=_export)

    preview = subparsers.add_parser(
        "preview", parents=[inputs_parser], help="show the joined inputs"
    )
    preview.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    preview.set_defaults(command=_preview)

    subparsers.add_parser("list", help="list the named jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser(
        "run", help="run a named job on a folder of Parquet tables"
    )
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "options",
        nargs="*",
        metavar="name=value",
        help="jam_factor, features, start, end, target, ...",
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of showing it",
    )
    run.set_defaults(command=_run_job)

    watch = subparsers.add_parser(
        "watch", help="run a streaming job on an inbox, resuming where it last stopped"
    )
    watch.add_argument("job", choices=list(_WATCHERS))
    watch.add_argument(
        "inbox",
        help="folder of CSV files for uploads, else of Parquet deliveries of the feed",
    )
    watch.add_argument("target", help="folder of the job's tables and checkpoint")
    watch.add_argument(
        "lookup",
        nargs="?",
        help="the saved model for scores, else the CSV list of top speeds",
    )
    watch.add_argument(
        "--every",
        help="keep running, with a batch as often as '1 minute'; else catch up and stop",
    )
    watch.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="split a backlog at this size",
    )
    watch.add_argument(
        "--jam-factor", default="0.5", help="for the jobs that read top speeds"
    )
    watch.add_argument(
        "--features", default=";".join(TIME_AND_WEATHER), help="for export"
    )
    watch.set_defaults(command=_watch)

    folders = subparsers.add_parser(
        "folders", help="list the folders that make up a versioned table now"
    )
    folders.add_argument("table")
    folders.add_argument(
        "--superseded",
        action="store_true",
        help="list the folders that it no longer needs",
    )
    folders.set_defaults(command=_folders)
    return parser


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("jamline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _export(arguments: argparse.Namespace) -> None:
    options = {
        "layout": arguments.layout,
        "zone": arguments.zone,
        "strict": arguments.strict,
    }
    settings = ExportSettings.parse(
        arguments.jam_factor,
        arguments.features,
        arguments.start,
        arguments.end,
        **options,
    )
    target = (
        timestamped_path(arguments.target, datetime.now())
        if arguments.stamp
        else arguments.target
    )
    inputs = read_csv_inputs(
        _get_spark_session(), arguments.readings, arguments.top_speeds
    )
    print(
        export_with_metrics(*inputs, settings, target, arguments.max_lost),
        file=sys.stderr,
    )
    print(target)


def _preview(arguments: argparse.Namespace) -> None:
    inputs = read_csv_inputs(
        _get_spark_session(), arguments.readings, arguments.top_speeds
    )
    for preview in (first_joined, first_covered):
        preview(*inputs, arguments.rows).show(arguments.rows)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, _, value in (option.partition("=") for option in arguments.options)
    }
    job = prepare_job(arguments.job, **options)
    result_df = job(_get_spark_session(), arguments.data_dir)
    if arguments.output:
        write_table(result_df, arguments.output)
    else:
        result_df.show(truncate=80)


def _watch(arguments: argparse.Namespace) -> None:
    job_class, read_stream, read_lookup = _WATCHERS[arguments.job]
    if (read_lookup is None) != (arguments.lookup is None):
        raise SettingError(
            "bad_option",
            f"{arguments.job} {'needs a' if read_lookup else 'takes no'} lookup table",
        )
    settings = ExportSettings.parse(arguments.jam_factor, arguments.features)
    spark = _get_spark_session()
    for path in filter(None, (arguments.inbox, arguments.lookup)):
        SharedPath(spark, path).require_existing()
    lookups = [read_lookup(spark, arguments.lookup)] if read_lookup else []
    options = {"settings": settings} if read_lookup is read_top_speeds else {}
    stream_df = read_stream(
        spark, arguments.inbox, maxBytesPerTrigger=arguments.batch_bytes
    )
    writer = job_class(spark, arguments.target, **options).writer(stream_df, *lookups)
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _folders(arguments: argparse.Namespace) -> None:
    table = VersionedTable.existing(_get_spark_session(), arguments.table)
    for folder in (
        table.superseded_folders() if arguments.superseded else table.folders()
    ):
        print(folder)
