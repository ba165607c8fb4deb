"""Format training examples as LIBSVM-style lines: ``label index:value index:value ...``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamline.functions.features import (
    PASSTHROUGH_FEATURES,
    FEATURES,
    format_feature,
    feature_value,
)
from jamline.functions.labels import JAM_LABEL

# Maximum value of each low-cardinality calendar field. Their tokens are looked up instead of formatted per row.
_CALENDAR_MAX_VALUES = {
    "month": 12,
    "day": 31,
    "hour": 23,
    "minute": 59,
    "weekday": 7,
    "period": 4,
}


def tokens(features: Sequence[str], zone: str = "UTC") -> list[Column]:
    """Return an ``index:value`` token per feature, indexed from 1. A token is null if its value is invalid."""
    return [
        _format_token(index, name, zone) for index, name in enumerate(features, start=1)
    ]


def join_tokens(label: Column, feature_tokens: Iterable[Column]) -> Column:
    """Concatenate the label and the non-null tokens, separated by single spaces."""
    return F.concat_ws(" ", label.cast("string"), *feature_tokens)


def compact_line(label: Column, features: Sequence[str], zone: str = "UTC") -> Column:
    """Build a single-spaced line. Invalid values are omitted, so training libraries read them as 0."""
    return join_tokens(label, tokens(features, zone))


def padded_line(label: Column, features: Sequence[str], zone: str = "UTC") -> Column:
    """Build a line with one field for each of the sixteen features, empty unless selected, plus a trailing empty field.

    Raw values are written without validation, and null is written as ``null``. Parentheses are removed and commas
    become spaces. Training libraries may reject these lines; the layout is for consumers that need byte-exact output.
    """
    tokens_by_feature = {
        name: (
            _format_raw_token(index, name)
            if name in PASSTHROUGH_FEATURES
            else _format_token(index, name, zone)
        )
        for index, name in enumerate(features, start=1)
    }
    empty = F.lit("")
    line = join_tokens(
        label, [*(tokens_by_feature.get(name, empty) for name in FEATURES), empty]
    )
    return F.replace(
        F.replace(F.replace(line, F.lit("(")), F.lit(")")), F.lit(","), F.lit(" ")
    )


LAYOUTS = {"compact": compact_line, "padded": padded_line}


def line_count_aggs() -> list[Column]:
    """Return the ``n_lines`` and ``n_jams`` aggregate expressions for the ``line`` column."""
    return [
        F.count("line").alias("n_lines"),
        F.count_if(F.col("line").startswith(str(JAM_LABEL))).alias("n_jams"),
    ]


def _format_token(index: int, name: str, zone: str) -> Column:
    if name in _CALENDAR_MAX_VALUES:
        precomputed_tokens = " ".join(
            f"{index}:{value}" for value in range(_CALENDAR_MAX_VALUES[name] + 1)
        )
        return F.get(F.split(F.lit(precomputed_tokens), " "), feature_value(name))
    return F.concat(F.lit(f"{index}:"), format_feature(name, zone))


def _format_raw_token(index: int, column_name: str) -> Column:
    return F.concat(F.lit(f"{index}:"), F.coalesce(column_name, F.lit("null")))
