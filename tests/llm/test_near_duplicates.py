import random
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jamline.llm import near_duplicates
from jamline.llm.minhash import (
    MinHashSettings,
    symmetric_difference_lower_bounds,
    sketch_texts,
)
from jamline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from jamline.llm.queries import group_near_duplicates
from jamline.statements import get_job_sql
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def shingles(text):
    words = text.split()
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def make_numbered_text(start, stop):
    """Build a text with shingles numbered from start to stop, so Jaccard similarity is easy to compute by hand."""
    return " ".join(map(str, range(start, stop + 4)))


def brute_force_clusters(texts, threshold_pct):
    shingle_sets, components = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if components[i] != components[j] and 100 * len(
                a & b
            ) >= threshold_pct * len(a | b):
                low, high = sorted([components[i], components[j]])
                components = [
                    low if component == high else component for component in components
                ]
    return [
        (i, len(shingle_set), component, i == component)
        for i, (shingle_set, component) in enumerate(zip(shingle_sets, components))
    ]


def test_group_near_duplicates_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_job_sql(group_near_duplicates)).to_arrow_table()
    assert_same_table(group_near_duplicates(spark, corpus_dir), expected)


def test_borderline_similarities_and_transitive_chains_match_brute_force(spark):
    texts = [
        make_numbered_text(0, 17),
        make_numbered_text(0, 20),
        make_numbered_text(1000, 1169),
        make_numbered_text(1000, 1200),
    ]
    texts += [
        make_numbered_text(2000 + 5 * step, 2100 + 5 * step) for step in range(25)
    ]
    texts += [
        replace_random_words(generate_text(1, 128), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    random.Random(1).shuffle(texts)
    components_df = find_near_duplicate_components(
        make_df(spark, enumerate(texts)), MinHashSettings(0.85), block_size=40
    )
    assert_same_rows(components_df, brute_force_clusters(texts, 85))


@pytest.mark.parametrize("block_size", [32, 16, 4])
def test_finds_pairs_not_involving_first_doc_in_bucket_without_bitmap_pruning(
    spark, block_size
):
    def sketch_into_single_bucket(texts, settings):
        constant_sketches = {
            "halves": pa.array([[1, 2]] * len(texts)),
            "parity": pa.array([bytes(32)] * len(texts)),
        }
        return sketch_texts(texts, settings) | constant_sketches

    texts = [
        make_numbered_text(1000 * (i % 20) + i // 20, 1000 * (i % 20) + 50)
        for i in range(45)
    ]
    texts += [
        make_numbered_text(50_000, 50_040),
        make_numbered_text(50_000, 50_050),
        make_numbered_text(60_000, 60_040),
        make_numbered_text(60_000, 60_051),
    ]
    with patch.object(near_duplicates, "sketch_texts", sketch_into_single_bucket):
        components_df = find_near_duplicate_components(
            make_df(spark, enumerate(texts)), block_size=block_size
        )
    assert_same_rows(components_df, brute_force_clusters(texts, 80))


def test_texts_sharing_only_a_passage_are_not_compared_pairwise(spark):
    texts = [
        f"{generate_text(0, 150)} {generate_text(seed, 50)}" for seed in range(1, 200)
    ]
    with patch.object(
        near_duplicates, "_block_pairs", wraps=near_duplicates._block_pairs
    ) as block_pairs_spy:
        assert (
            find_near_duplicate_components(
                make_df(spark, enumerate(texts)), block_size=1
            )
            .filter("not kept")
            .isEmpty()
        )
    assert (
        block_pairs_spy.call_args.args[0]
        .groupBy("bucket")
        .count()
        .filter("count > 8")
        .isEmpty()
    )


@pytest.mark.parametrize("bare_templates", [0, 1])
def test_templated_texts_are_compared_only_with_viable_candidates(
    spark, bare_templates
):
    template = make_numbered_text(0, 81)
    texts = [
        f"{template} {make_numbered_text(1000 * i, 1000 * i + 8 + i % 10)}"
        for i in range(1, 300)
    ]
    texts += [template] * bare_templates
    with patch.object(
        near_duplicates, "_closest_strangers", wraps=near_duplicates._closest_strangers
    ) as search_spy:
        components_df = find_near_duplicate_components(
            make_df(spark, enumerate(texts)), block_size=4
        )
    assert_same_rows(components_df, brute_force_clusters(texts, 80))
    templated_by_bucket = (
        search_spy.call_args_list[0].args[0].filter("node.doc < 299").groupBy("bucket")
    )
    large_buckets_df = templated_by_bucket.agg(
        F.count("*").alias("size"), F.max("partners").alias("partners")
    ).filter("size > 8")
    assert large_buckets_df.filter(F.col("partners") > bare_templates).isEmpty()


def test_half_key_collision_rate_matches_jaccard_prediction():
    settings = MinHashSettings(0.85)
    pairs = [
        (make_numbered_text(start, start + 85), make_numbered_text(start, start + 100))
        for start in range(0, 200_000, 200)
    ]
    a, b = (
        sketch_texts(pa.array(side), settings)["halves"].to_pylist()
        for side in zip(*pairs)
    )
    collision_counts = [len(set(x) & set(y)) for x, y in zip(a, b)]
    assert min(collision_counts) >= 2
    assert sum(collision_counts) / len(pairs) / settings.n_halves == pytest.approx(
        0.85**3, abs=0.015
    )


def test_bitmap_lower_bound_never_exceeds_symmetric_difference_across_sizes():
    texts = [
        make_numbered_text(start, start + size)
        for start in (0, 3)
        for size in (1, 120, 127, 128, 135, 700, 5000)
    ]
    bitmaps = sketch_texts(pa.array(texts), MinHashSettings())["parity"].to_pylist()
    for a, bounds in zip(texts, symmetric_difference_lower_bounds(bitmaps, bitmaps)):
        for b, bound in zip(texts, bounds):
            assert (a != b) <= bound <= len(shingles(a) ^ shingles(b))


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    first = make_numbered_text(0, 50)
    second = make_numbered_text(100, 150)
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (8, make_numbered_text(0, 51)),
        (8, second),
        (None, "alone"),
        (9, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    outcomes = [
        (7, False),
        (7, True),
        (7, True),
        (7, False),
        (8, True),
        (None, True),
        (9, True),
    ]
    expected = [(doc_id, *outcome) for (doc_id, _), outcome in zip(rows, outcomes)]
    assert_same_rows(
        find_near_duplicate_components(docs_df).drop("n_shingles"), expected
    )
    deduplicated_df = with_conflicting_columns(
        make_df(spark, [(7, first), (8, second), (None, "alone"), (9, None)])
    )
    assert_same_rows(drop_near_duplicates(docs_df), deduplicated_df.collect())
