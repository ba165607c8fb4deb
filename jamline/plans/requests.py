"""Process a queue of export requests, with the same validation and defaults as the command line."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from jamline.functions.features import FEATURES, format_feature
from jamline.functions.labels import is_jam, label
from jamline.functions.lines import join_tokens, line_count_aggs
from jamline.functions.parsing import prevent_inlining
from jamline.operators.examples import build_labelled_examples
from jamline.session import setting
from jamline.settings import ExportSettings, SettingError, TimeWindow
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import resolve_output_path
from jamline.sources.tables import load_inputs, load_table
from jamline.sources.training_text import read_partitioned_lines

_log = logging.getLogger(__name__)

# Each open file needs a buffer. A task that reaches this limit falls back to sorting its remaining lines by request.
_MAX_OPEN_FILES = 64

# Schema of a parsed request. Each feature column holds its token prefix, such as "3:", or null if not requested.
_PARSED_REQUEST_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "status": pa.string(),
        "n_features": pa.int32(),
        "jam_factor": pa.float64(),
        "start": pa.string(),
        "end": pa.string(),
        **{f"{name}_prefix": pa.string() for name in FEATURES},
    }
)


def process_export_requests(
    requests: DataFrame, readings: DataFrame, top_speeds: DataFrame, target: str
) -> DataFrame:
    """Validate every request and export each valid one to ``target/request_id=<id>``.

    Requests are job parameters, so they are validated on the driver like any other settings. Valid requests are
    then joined to the examples, so one pass over the readings serves them all.

    Returns:
        One row per request: its ``status`` (``ok``, ``bad_factor``, ``bad_features`` or ``bad_window``) and,
        if it is valid, ``n_features`` and the ``n_lines`` and ``n_jams`` in its output directory.
    """
    spark = requests.sparkSession
    root = SharedPath(spark, target)
    root.require_new()
    parsed_rows = [
        _validate_request(request)
        for request in requests.toLocalIterator(prefetchPartitions=True)
    ]
    parsed_requests = spark.createDataFrame(
        pa.Table.from_pylist(parsed_rows, _PARSED_REQUEST_SCHEMA)
    )
    is_ok = F.col("status") == "ok"
    if settings_by_id := {
        row["request_id"]: row["settings"] for row in parsed_rows if "settings" in row
    }:
        lines = _build_request_lines(
            parsed_requests.filter(is_ok),
            readings,
            top_speeds,
            _merge_request_settings(list(settings_by_id.values())),
        )
        # Keep one writer open per request to stream lines out. By default each task buffers and sorts them all.
        with setting(
            lines.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            lines.write.partitionBy("request_id").text(target)
    for request_id in settings_by_id:
        (root / f"request_id={request_id}").make_folder()
    written_lines = read_partitioned_lines(spark, target, "request_id")
    counts = written_lines.groupBy(
        F.col("request_id").cast("bigint").alias("request_id")
    ).agg(*line_count_aggs())
    totals = (
        F.when(is_ok, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("n_lines", "n_jams")
    )
    return parsed_requests.join(counts, "request_id", "left").select(
        "request_id", "status", "n_features", *totals
    )


def _validate_request(request: Row) -> dict:
    try:
        settings = ExportSettings.parse(
            request.jam_factor,
            request.features,
            request.window_start,
            request.window_end,
        )
    except SettingError as error:
        _log.info("request %s is refused: %s", request.request_id, error)
        return {"request_id": request.request_id, "status": error.status}
    return {
        "request_id": request.request_id,
        "status": "ok",
        "settings": settings,
        "n_features": len(settings.features),
        "jam_factor": settings.jam_factor,
        "start": settings.window.start.isoformat(),
        "end": settings.window.end.isoformat(),
        **{
            f"{name}_prefix": f"{index}:"
            for index, name in enumerate(settings.features, start=1)
        },
    }


def _merge_request_settings(request_settings: list[ExportSettings]) -> ExportSettings:
    """Return settings with the union of the requested features and a window spanning all requests."""
    windows = [settings.window for settings in request_settings]
    return ExportSettings(
        features=[name for settings in request_settings for name in settings.features],
        window=TimeWindow(
            min(window.start for window in windows),
            max(window.end for window in windows),
        ),
    )


def _build_request_lines(
    valid_requests: DataFrame,
    readings: DataFrame,
    top_speeds: DataFrame,
    merged_settings: ExportSettings,
) -> DataFrame:
    examples = (
        build_labelled_examples(readings, top_speeds, merged_settings)
        .withColumn(
            "texts",
            F.struct(
                *(format_feature(name).alias(name) for name in merged_settings.features)
            ),
        )
        .withColumn("texts", prevent_inlining(F.col("texts")))
    )
    measured_at = F.col("measured_at")
    start = F.col("start").cast("timestamp_ntz")
    end = F.col("end").cast("timestamp_ntz")
    requests_by_year = valid_requests.withColumns(
        {"start": start, "end": end}
    ).withColumn("wanted_year", F.explode(F.sequence(F.year(start), F.year(end))))
    jam = is_jam(F.col("speed"), F.col("top_speed"), F.col("jam_factor"))
    prefixes = {name: F.col(f"{name}_prefix") for name in merged_settings.features}
    tokens = (
        F.when(prefix.isNotNull(), F.concat(prefix, f"texts.{name}"))
        for name, prefix in prefixes.items()
    )
    matched = examples.join(
        requests_by_year,
        (F.year(measured_at) == F.col("wanted_year")) & measured_at.between(start, end),
    )
    return matched.select("request_id", join_tokens(label(jam), tokens).alias("line"))


def export_entry_point(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Validate the queued export requests, export the valid ones and report the status of each."""
    requests = load_table(spark, data_dir, "export_requests")
    return process_export_requests(
        requests,
        *load_inputs(spark, data_dir),
        resolve_output_path(spark, target, "requests"),
    )
