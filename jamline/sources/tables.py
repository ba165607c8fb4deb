"""Schemas and readers for the input tables.

A data directory holds one Parquet table per name. Fields that came from CSV are kept as raw strings, because
exports preserve their formatting (``13.40`` stays ``13.40``) and sensor ids are compared as exact strings.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Fields of the two CSV inputs, in file order.
MEASUREMENTS = (
    "registration",
    "velocity",
    "rainfall",
    "temperature",
    "latitude",
    "longitude",
    "completeness",
)
READING_FIELDS = ("sensor_id", "ts", *MEASUREMENTS)
TOP_SPEED_FIELDS = ("sensor_id_mv", "max_velocity")


def string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{field} string" for field in fields)


READING_SCHEMA = string_schema(READING_FIELDS)
TOP_SPEED_SCHEMA = string_schema(TOP_SPEED_FIELDS)
FEED_SCHEMA = f"arrival_id bigint, arrived_at timestamp_ntz, {READING_SCHEMA}"

TABLE_SCHEMAS = {
    "readings": READING_SCHEMA,
    "reading_feed": FEED_SCHEMA,
    "reading_lines": "file_id bigint, line_no bigint, line_text string",
    "max_velocities": TOP_SPEED_SCHEMA,
    "max_velocity_lines": "line_no bigint, line_text string",
    "max_velocity_revisions": f"revision_id bigint, revised_at timestamp_ntz, {TOP_SPEED_SCHEMA}",
    "export_requests": (
        "request_id bigint, jam_factor string, features string, window_start string, window_end string"
    ),
    "incident_log": (
        "incident_id bigint, sensor_id string, kind string, started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
}

DEFAULT_BATCH_BYTES = 8 << 30


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory. The explicit schema avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the readings and top speeds for an export."""
    return load_table(spark, data_dir, "readings"), load_table(
        spark, data_dir, "max_velocities"
    )


def file_stream_reader(spark: SparkSession, schema: str, **options) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size. Options are passed to Spark's file source.

    ``maxFileAge`` is raised because Spark otherwise skips files more than a week older than the newest one.
    """
    batch_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(
        **{"maxFileAge": "36500d", **batch_limit, **options}
    )


def watch_feed(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream feed records from a directory of Parquet files. Options are passed to Spark's file source."""
    return file_stream_reader(spark, FEED_SCHEMA, **options).parquet(folder)
