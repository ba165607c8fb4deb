"""Set-similarity join for skewed prefix tokens, which occur in too many lines for one task (e.g. boilerplate, logs).

One earlier match is enough to mark a line as a duplicate, so a cluster of similar lines is never expanded into all
of its pairs:

1. Compare each line with the earliest line that has the same token, and the earliest with the same token and size.
2. While a token has many unmatched lines, split them into small random groups and compare each line with the closest
   earlier line in its group. For a cluster of similar lines, this leaves about one unmatched line per group.
3. Join the remaining unmatched lines to all lines with the same token that pass the filters, in cells of bounded size.

The first two steps are optimizations. The third makes the result exact.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.llm.corpus import stage

# Takes candidate (``line``, ``partner``) pairs and returns the ``line`` of each pair that matches.
PairVerifier = Callable[[DataFrame], DataFrame]

_CANDIDATE_SAMPLE_SIZE = 32


def pair_with_earliest(entries: DataFrame) -> DataFrame:
    """Pair each ``line`` with the earliest ``partner`` for its token, and the earliest for its token and size."""
    group_key = F.explode(
        F.array(F.xxhash64("token"), F.xxhash64("token", "size"))
    ).alias("kind")
    keyed_lines = entries.select("line", group_key)
    earliest = stage(keyed_lines.groupBy("kind").agg(F.min("line").alias("partner")))
    return (
        keyed_lines.join(earliest, "kind")
        .filter(F.col("partner") < F.col("line"))
        .drop("kind")
    )


def match_skewed_tokens(
    entries: DataFrame,
    matched: DataFrame,
    verify: PairVerifier,
    threshold: Fraction,
    block_size: int,
) -> DataFrame:
    """Return ``matched`` plus every other ``line`` in ``entries`` that matches an earlier line in ``entries``."""
    probes = stage(entries.join(matched, "line", "left_anti"))
    token_counts = probes.groupBy("token").count()
    while not (
        token_counts := stage(token_counts.filter(F.col("count") > block_size))
    ).isEmpty():
        new_matches = stage(
            verify(
                _find_closest_in_sample(probes.join(token_counts, "token"), threshold)
            )
        )
        matched = matched.union(new_matches)
        probes = stage(probes.join(new_matches, "line", "left_anti"))
        updated_counts = (
            probes.groupBy("token")
            .count()
            .join(token_counts.toDF("token", "before"), "token")
        )
        token_counts = updated_counts.filter(
            2 * F.col("count") <= F.col("before")
        ).drop("before")
    remaining_pairs = _join_candidate_pairs(
        *_assign_join_cells(probes, entries, threshold, block_size), threshold
    )
    return matched.union(verify(stage(remaining_pairs.drop("differing"))))


def _find_closest_in_sample(probes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one ``partner`` per ``line``: the closest earlier candidate in its random groups.

    The token's line ``count`` seeds the group assignment, so the groups differ on each iteration.
    """
    group_id = F.pmod(
        F.xxhash64("line", "token", "count"),
        F.ceil(F.col("count") / _CANDIDATE_SAMPLE_SIZE),
    )
    salted_probes = probes.withColumn("cell", F.xxhash64("token", group_id))
    closest = F.min(F.struct("differing", "partner"))["partner"].alias("partner")
    return (
        _join_candidate_pairs(salted_probes, salted_probes, threshold)
        .groupBy("line")
        .agg(closest)
    )


def _assign_join_cells(
    probes: DataFrame, entries: DataFrame, threshold: Fraction, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``cell`` join key to both sides, with one cell per token, probe block and entry block.

    In a matching pair, the smaller line has the token early enough in its prefix to match a line of its own size.
    Two lines that both have it later, such as templated lines whose rarest words are their variable fields, are
    therefore never compared.
    """
    numerator, denominator = threshold.as_integer_ratio()
    n_remaining, size = (F.col(name).cast("bigint") for name in ("rest", "size"))
    is_early = n_remaining * (numerator + denominator) >= 2 * size * numerator
    group_keys = ["token", "early"]
    entries = entries.withColumn("early", is_early)
    probes = probes.withColumn("early", F.explode(F.lit([True, False]))).filter(
        F.col("early") | is_early
    )

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / block_size).alias(axis)
        )

    grid = stage(
        count_blocks(probes, "row").join(count_blocks(entries, "column"), group_keys)
    )

    def salt_and_replicate(
        df: DataFrame, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        return (
            df.join(grid, group_keys)
            .withColumn(salt_axis, F.pmod(F.xxhash64("line"), salt_axis))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1)),
            )
            .withColumn("cell", F.xxhash64(*group_keys, "row", "column"))
        )

    return salt_and_replicate(probes, "row", "column"), salt_and_replicate(
        entries, "column", "row"
    )


def _join_candidate_pairs(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each probe ``line`` with every earlier ``partner`` in the same ``cell`` that passes the filters."""
    numerator, denominator = threshold.as_integer_ratio()
    total_size = F.col("a.size").cast("bigint") + F.col("b.size")
    max_overlap = F.least("a.rest", "b.rest").cast("bigint")
    distance = _hamming_distance("low") + _hamming_distance("high")
    conditions = [
        F.col("a.cell") == F.col("b.cell"),
        max_overlap * (numerator + denominator) >= total_size * numerator,
        distance * (numerator + denominator) <= total_size * (denominator - numerator),
        F.col("b.line") < F.col("a.line"),
    ]
    # Force a sort-merge join to distribute the cells; a broadcast join would keep all cells of a block in one task.
    pairs = probes.alias("a").join(entries.alias("b").hint("merge"), conditions)
    return pairs.select(
        "a.line", F.col("b.line").alias("partner"), distance.alias("differing")
    )


def _hamming_distance(column_name: str) -> Column:
    return F.bit_count(F.col(f"a.{column_name}").bitwiseXOR(F.col(f"b.{column_name}")))
