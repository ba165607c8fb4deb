"""Finding credentials in texts, with built-in expressions only.

Three patterns catch the well-known shapes. Besides, every long token is presumed to be a random secret until a
battery of tests shows order in it. Which tokens count as orderly is decided for the whole corpus by the procedure
of Benjamini and Hochberg, apart for each encoding and class of length, since the tests' power and the share of
ordinary words both depend on those.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamline.functions.parsing import prevent_inlining
from jamline.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    materialize_lookup_table,
    stage,
    join_on_document_key,
)
from jamline.llm.expressions import let, null_to_empty, prefix_sums
from jamline.llm.randomness import infer_encoding, randomness_p_value


class SecretPattern(NamedTuple):
    """A pattern whose leftmost, non-overlapping matches count if the given group has ``min_length`` characters."""

    regex: str
    group: int = 0
    min_length: int = 0


# The shapes of credentials, in the order in which spans with the same start are listed.
KNOWN_SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"

_SECRET_KINDS = [*KNOWN_SECRET_PATTERNS, RANDOM_KIND]
_TEST_FAMILY_COLUMNS = ["encoding", "length_class"]
_LENGTH_CLASSES_PER_DOUBLING = 2

# P-values are rounded up to a logarithmic grid, so that ranking them takes a small histogram and no sort.
_EVIDENCE_SCALE = 16
_MIN_P_VALUE = 1e-18


def find_secrets(
    docs: DataFrame, *, min_token_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` of each find, in code points from 0.

    Spans are sorted by start, then by kind as in ``KNOWN_SHAPES``, and cover whole matches. Kinds may overlap,
    but a ``random`` token that lies inside a known shape is not listed again. Of the tokens dismissed as orderly,
    the expected share of truly random ones is at most ``false_discovery_rate``. A null or empty text has no
    secrets. Null ids and repeated rows are handled as the package describes.
    """
    if min_token_length < 4 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "min_token_length must be at least 4, and false_discovery_rate between 0 and 1"
        )
    spans = stage(
        _score_candidate_spans(select_keyed_texts(docs), min_token_length).distinct()
    )
    tokens = spans.filter(F.col("evidence").isNotNull())
    thresholds = materialize_lookup_table(
        compute_fdr_thresholds(tokens, false_discovery_rate)
    )
    undismissed = tokens.join(thresholds, _TEST_FAMILY_COLUMNS, "left").filter(
        F.col("threshold").isNull() | (F.col("evidence") < F.col("threshold"))
    )
    found = spans.filter(F.col("kind") != RANDOM_KIND).unionByName(
        undismissed.select(*spans.columns)
    )

    rank = F.array_position(F.lit(_SECRET_KINDS), F.col("kind")).alias("rank")
    earlier = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = (F.col("kind") == RANDOM_KIND) & (
        F.col("end") <= F.coalesce(F.max("end").over(earlier), F.lit(0))
    )
    listed = (
        found.select("*", rank)
        .withColumn("covered", is_covered)
        .filter(~F.col("covered"))
    )
    in_order = F.sort_array(
        F.collect_list(
            F.struct("start", "rank", F.struct("kind", "start", "end").alias("span"))
        )
    )
    per_document = stage(
        listed.groupBy(*DOC_KEY).agg(in_order["span"].alias("secrets"))
    )
    return join_on_document_key(
        docs,
        per_document,
        lambda match: {"secrets": F.coalesce(match["secrets"], F.array())},
    )


def compute_fdr_thresholds(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Per ``encoding`` and ``length_class``, the least ``evidence`` of order that the step-up procedure accepts."""
    family = Window.partitionBy(*_TEST_FAMILY_COLUMNS)
    rank_share = F.sum("count").over(family.orderBy(F.desc("evidence"))) / F.sum(
        "count"
    ).over(family)
    passes = (
        F.exp(-F.col("evidence") / _EVIDENCE_SCALE) <= false_discovery_rate * rank_share
    )
    histogram = (
        tokens.groupBy(*_TEST_FAMILY_COLUMNS, "evidence")
        .count()
        .withColumn("passes", passes)
    )
    return (
        histogram.filter("passes")
        .groupBy(*_TEST_FAMILY_COLUMNS)
        .agg(F.min("evidence").alias("threshold"))
    )


def p_value_to_evidence(p_value: Column) -> Column:
    """A p-value's step on the grid; more means more orderly."""
    return F.floor(-_EVIDENCE_SCALE * F.log(F.greatest(p_value, F.lit(_MIN_P_VALUE))))


def find_match_spans(text: Column, kind: str, pattern: SecretPattern) -> Column:
    """The ``kind``, ``start``, ``end`` and group ``value`` of a pattern's matches in a text that is not null."""
    regex = F.lit(pattern.regex)

    def locate(values: Column, lengths: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, lengths, lambda gap, length: F.length(gap) + length)
        )

        def span(end: Column, i: Column) -> Column:
            start = (end - lengths[i]).alias("start")
            return F.struct(
                F.lit(kind).alias("kind"),
                start,
                end.alias("end"),
                values[i].alias("value"),
            )

        return F.filter(
            F.transform(ends, span),
            lambda found: F.length(found["value"]) >= pattern.min_length,
        )

    def spans(values: Column) -> Column:
        lengths = F.transform(
            F.regexp_extract_all(text, regex, 0), lambda match: F.length(match)
        )
        return F.when(
            F.size(values) > 0, let(lengths, lambda bound: locate(values, bound))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, regex, pattern.group), spans)


def _score_candidate_spans(texts: DataFrame, min_token_length: int) -> DataFrame:
    """All matches and long tokens, the latter with their family and ``evidence``. No secret's value is kept."""
    patterns = KNOWN_SECRET_PATTERNS | {
        RANDOM_KIND: SecretPattern(
            f"([A-Za-z0-9+/_-]{{{min_token_length},}})={{0,2}}", 1
        )
    }
    matches = F.concat(
        *(
            find_match_spans(null_to_empty(F.col("text")), kind, pattern)
            for kind, pattern in patterns.items()
        )
    )
    keyed = texts.select("text", prevent_inlining(F.struct(*DOC_KEY)).alias("key"))
    token = F.col("value")
    encoding = F.col("encoding")
    spans = keyed.select("key.*", F.inline(matches))
    return spans.withColumn(
        "encoding", F.when(F.col("kind") == RANDOM_KIND, infer_encoding(token))
    ).select(
        *DOC_KEY,
        "kind",
        "start",
        "end",
        "encoding",
        F.floor(_LENGTH_CLASSES_PER_DOUBLING * F.log2(F.length(token))).alias(
            "length_class"
        ),
        F.when(
            encoding.isNotNull(),
            p_value_to_evidence(randomness_p_value(token, encoding)),
        ).alias("evidence"),
    )
