"""Read and write headerless CSV files of readings and top speeds.

Fields are mapped by position and kept as untrimmed strings. Empty and missing fields are null, extra fields are
ignored and lines containing only spaces are skipped. Headers and malformed lines are treated as ordinary rows.

Files are read as text and split by :func:`split_fields`. Spark's CSV reader would drop lines of control
characters, and fail on the comma-heavy error dumps that sensors send.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.functions.parsing import prevent_inlining
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import create_working_folder
from jamline.sources.tables import READING_FIELDS, TOP_SPEED_FIELDS, file_stream_reader

_LINE_SCHEMA = "line_text string"

# Matches a field and its trailing comma. Group 1 is quoted content (quotes escaped by doubling), group 2 unquoted.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)",|([^,]*+),)'
_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column, n_fields: int) -> Column:
    """Split a CSV line into an array starting with its first ``n_fields`` fields. The remainder is never split."""
    leading_fields = F.regexp_extract(
        F.concat(line, F.lit(",")), rf"\A{_FIELD_PATTERN}{{1,{n_fields}}}", 0
    )
    # A line cannot contain a newline, so it is safe to use as the field delimiter.
    unquoted = F.replace(
        F.regexp_replace(leading_fields, _FIELD_PATTERN, "$1$2\n"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",", n_fields + 1)
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a file, directory or glob as nine string columns."""
    return _rows(spark.read.schema(_LINE_SCHEMA).text(path), READING_FIELDS)


def watch_readings(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream readings from new files in a directory. Options are passed to Spark's file source."""
    return _rows(
        file_stream_reader(spark, _LINE_SCHEMA, **options).text(folder), READING_FIELDS
    )


def read_top_speeds(spark: SparkSession, path: str) -> DataFrame:
    """Load top speeds as two string columns."""
    return _rows(spark.read.schema(_LINE_SCHEMA).text(path), TOP_SPEED_FIELDS)


def read_csv_inputs(
    spark: SparkSession, readings_path: str, top_speeds_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load the readings and top speeds for an export. Raise ``FileNotFoundError`` if either is missing."""
    for path in (readings_path, top_speeds_path):
        SharedPath(spark, path).require_existing()
    return read_readings(spark, readings_path), read_top_speeds(spark, top_speeds_path)


def write_top_speeds(top_speeds: DataFrame, path: str) -> None:
    """Write top speeds as CSV to a new directory, preserving sensor ids verbatim."""
    SharedPath(top_speeds.sparkSession, path).require_new()
    top_speeds.select(*TOP_SPEED_FIELDS).write.options(**_WRITE_OPTIONS).csv(path)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def with_reading_fields(lines: DataFrame) -> DataFrame:
    """Parse the CSV lines in ``line_text`` and append the nine reading columns."""
    return _with_fields(lines, READING_FIELDS)


def escape_leading_bom(line: Column) -> Column:
    """Prepend a blank line to a line that starts with U+FEFF, so that it round-trips unchanged.

    Readers would otherwise strip the character as a byte order mark (BOM) at the start of a file.
    """
    return (
        F.when(line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line))
        .otherwise(line)
        .alias("line_text")
    )


def restore_files(lines: DataFrame, folder: str | None = None) -> str:
    """Write uploaded lines back to CSV files and return their directory, by default a temporary one.

    The write is skipped if the directory already has a ``_SUCCESS`` marker.
    """
    folder = folder or f"{create_working_folder(lines.sparkSession)}/files"
    if not SharedPath(lines.sparkSession, f"{folder}/_SUCCESS").exists():
        lines.select(escape_leading_bom(F.col("line_text"))).write.text(folder)
    return folder


def _with_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    fields = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(field_names)
    )
    split_df = lines.withColumn(
        "fields", prevent_inlining(split_fields(F.col("line_text"), len(field_names)))
    )
    return split_df.select(*lines.columns, *fields)


def _rows(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    return _with_fields(
        lines.select("line_text").filter(~is_blank(F.col("line_text"))), field_names
    ).drop("line_text")
