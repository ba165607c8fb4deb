"""Corpus table schemas, the document key, and DataFrame helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.session import setting
from jamline.sources.scratch import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Composite key that identifies a document and defines its sort order. Neither column is ever null.
DOC_KEY = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version int"
MISSING_ID = 2**63 - 1

MAX_BROADCAST_BYTES = 64 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit.

    Each task holds several copies of a batch outside the executor heap, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4000k")


def document_key_columns() -> list[Column]:
    """Return the expressions that derive the ``DOC_KEY`` columns from a document row."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MISSING_ID))
    return [doc_id.alias("doc"), F.hash("text").alias("version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` for each document."""
    return docs.select(*document_key_columns(), "text")


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, clean up their shuffle files, and return the written table."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows)


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for joins, adding a broadcast hint only if their JSON size is within ``MAX_BROADCAST_BYTES``."""
    table = stage(rows)
    n_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if n_bytes <= MAX_BROADCAST_BYTES else table


def unique_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, rows.columns)))


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: dict[str, Column],
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``rows`` to ``table`` and add the columns that ``derive_columns`` builds from the matched row.

    ``derive_columns`` receives that row as a struct, or null if there is no match. ``on`` maps column names in
    ``table`` to expressions over ``rows``. The join is null-safe.
    """
    temp_column = unique_column_name(rows)
    conditions = [
        value.eqNullSafe(F.col(temp_column)[field]) for field, value in on.items()
    ]
    joined = rows.join(
        table.select(F.struct("*").alias(temp_column)), conditions, "left"
    )
    return joined.withColumns(derive_columns(F.col(temp_column))).drop(temp_column)


def join_on_document_key(
    docs: DataFrame,
    lookup: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Apply :func:`join_lookup` on ``DOC_KEY``. ``lookup`` must have at most one row per key."""
    return join_lookup(
        docs, lookup, dict(zip(DOC_KEY, document_key_columns())), derive_columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``excluded``."""
    temp_column = unique_column_name(docs)
    excluded_keys = excluded.select(F.struct(*DOC_KEY).alias(temp_column))
    return docs.join(
        excluded_keys,
        F.struct(*document_key_columns()) == F.col(temp_column),
        "left_anti",
    )
