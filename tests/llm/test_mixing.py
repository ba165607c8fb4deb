from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jamline.llm.mixing import mix_sources, explode_copies
from jamline.llm.queries import mix_corpus
from tests.compare import assert_same_rows, column
from tests.llm.corpora import (
    make_df,
    read_rows,
    with_conflicting_columns,
    words,
    write_corpus,
)


def reference_targets(sizes):
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * budget_per_weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_valid_mix(spark, data_dir):
    mixed = mix_corpus(spark, data_dir).collect()
    by_source = defaultdict(list)
    assert_same_rows(
        [row[:2] for row in mixed],
        [(row[0], len(words(row[1]))) for row in read_rows(data_dir)],
    )
    for row in mixed:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in rows
            if row.size
        )
    return sorted(mixed)


def make_weights_df(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_mix_meets_targets_regardless_of_row_order(spark, corpus_dir, tmp_path):
    reordered_dir = write_corpus(tmp_path, documents=reversed(read_rows(corpus_dir)))
    assert assert_valid_mix(spark, corpus_dir) == assert_valid_mix(spark, reordered_dir)


def test_redistributes_excess_from_capped_sources_to_large_source(spark, tmp_path):
    counts = {"hot": 3000, "Z": 700, "é": 300, "": 100, "😀": 150, "￮": 1, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, "word " * (1 + i % 7), None, source) for i, source in enumerate(sources)
    ]
    assert_valid_mix(
        spark, write_corpus(tmp_path, documents=[*rows, (-1, " ", None, "wordless")])
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source")
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    mixed = mix_sources(
        docs,
        make_weights_df(spark, [("only", 1.0)]),
        size=F.lit(1),
        quality=quality,
        budget=50_000,
    )
    upsampled_counts = dict(
        mixed.filter("copies = 2").groupBy(F.col("doc_id") % 2).count().collect()
    )
    assert (
        upsampled_counts[0] + upsampled_counts[1] == 10_000
        and mixed.filter("copies = 1").count() == 30_000
    )
    # With exponential sampling keys, 4x the weight raises the probability of not being sampled to the fourth power.
    assert 1 - upsampled_counts[0] / 20_000 == pytest.approx(
        (1 - upsampled_counts[1] / 20_000) ** 4, abs=0.02
    )


def test_handles_edge_case_sizes_qualities_weights_and_rows(spark):
    rows = [(1, "1", None, "a", 10)] * 2 + [
        (2, "NaN", None, "a", 10),
        (3, None, None, "a", 10),
    ]
    rows += [
        (4, "-1", None, "a", 10),
        (None, "Infinity", None, "a", 10),
        (5, "1", None, "a", None),
    ]
    rows += [
        (6, "1", None, "a", -5),
        (7, "1", None, "unlisted", 10),
        (8, "1", None, None, 10),
    ]
    mixed = mix_sources(
        with_conflicting_columns(make_df(spark, rows)),
        make_weights_df(spark, [("a", 1.0), (None, 5.0), ("absent", 9.0)]),
        size=F.col("n_chars"),
        quality=F.col("text").cast("double"),
        budget=60,
    )
    exploded = explode_copies(mixed)
    assert_same_rows(exploded.select("doc_id"), [(1,), (1,), (None,), (8,), (8,), (8,)])
    assert set(column(exploded, "size")) == {"extra"}
