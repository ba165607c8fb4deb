import math
import random
from collections import Counter

import pytest
import regex

from jamline.llm.decontamination import (
    LeakSearchSettings,
    drop_contaminated_documents,
    find_leaks,
    flag_leaks,
    join_within_hamming_radius,
)
from jamline.llm.queries import flag_benchmark_leaks
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    read_rows,
    read_texts,
    with_conflicting_columns,
)


def shingles(text, width):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def brute_force_matches(docs, items, search):
    """Compare every sliding window of every document with every benchmark item by IDF-weighted Jaccard similarity."""
    items = {
        item_id: item_shingles
        for item_id, text in items
        if (item_shingles := shingles(text, search.shingle_words))
    }
    item_frequency = Counter(
        shingle for item_shingles in items.values() for shingle in set(item_shingles)
    )

    def total_weight(counts):
        return sum(
            n
            * math.ceil(100 * math.log1p(len(items) / max(item_frequency[shingle], 1)))
            for shingle, n in counts.items()
        )

    for doc_id, text in docs:
        doc_shingles = shingles(text, search.shingle_words)
        for item_id, item_shingles in items.items():
            windows = (
                Counter(doc_shingles[start : start + len(item_shingles)])
                for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
            )
            similarities = [
                total_weight(window & Counter(item_shingles))
                / total_weight(window | Counter(item_shingles))
                for window in windows
            ]
            if max(similarities) >= search.similarity:
                yield doc_id, item_id, max(similarities), similarities.index(
                    max(similarities)
                )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus_dir):
    items = [
        (item_id, text)
        for item_id, text in read_rows(corpus_dir, "benchmark")
        if item_id >= 0
    ]
    item_ids_by_doc = {
        doc_id: [i for i, item in items if item in (text or "")]
        for doc_id, text in read_texts(corpus_dir).items()
    }
    assert any(item_ids_by_doc.values())
    expected = [
        (doc_id, bool(item_ids), item_ids, float(bool(item_ids)))
        for doc_id, item_ids in item_ids_by_doc.items()
    ]
    assert_same_rows(flag_benchmark_leaks(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "search", [LeakSearchSettings(), LeakSearchSettings(3, 0.5, radius=63, n_blocks=32)]
)
def test_edited_truncated_and_repeated_items_match_brute_force(spark, search):
    template = "Which of the following statements is true?"
    items = [(i, f"{template} {generate_text(i, 8 + 15 * i)}") for i in range(7)] + [
        (7, "la " * 12)
    ]
    docs = [(-1, None), (-2, template), (-3, "la " * 11), (-4, "la " * 40)]
    docs.append((-5, items[6][1].upper().replace(" ", ",\n")))
    for i in range(42):
        excerpt = replace_random_words(items[i % 7][1], i, i % 4).split(" ", i % 3)[-1]
        docs.append(
            (
                i,
                f"{generate_text(100 + i, i % 5 * 9)} {excerpt} {generate_text(200 + i, i % 2 * 30)}",
            )
        )
    leaks = find_leaks(make_df(spark, docs), make_df(spark, items, "benchmark"), search)
    expected = list(brute_force_matches(docs, items, search))
    assert (
        10 < len(expected)
        and min(similarity for _, _, similarity, _ in expected) < 0.85
    )
    assert_same_rows(leaks.drop("version"), expected)


@pytest.mark.parametrize(("radius", "n_blocks"), [(17, 6), (3, 4), (4, 2)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, n_blocks):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + delta))
        for delta in (-1, 0, 0, 1) * 100
    ]
    evenly_spaced_mask = sum(1 << step * 64 // radius for step in range(radius))
    probes = [
        rng.choice(indexed) ^ mask for mask in [0, evenly_spaced_mask, *flip_masks]
    ]

    def make_fingerprints_df(fingerprints, id_col):
        rows = [(i, 1, bits - 2**63) for i, bits in enumerate(fingerprints)]
        return spark.createDataFrame(
            rows, f"{id_col} int, length int, fingerprint bigint"
        )

    pairs = join_within_hamming_radius(
        make_fingerprints_df(probes, "probe"),
        make_fingerprints_df(indexed, "item"),
        LeakSearchSettings(radius=radius, n_blocks=n_blocks),
    )
    expected = [
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
        if (a ^ b).bit_count() <= radius
    ]
    assert_same_rows(pairs.select("probe", "item"), expected)


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    benchmark = make_df(
        spark,
        [(1, "Eureka"), (2, "two plus two?"), (3, "one two three four five")],
        "benchmark",
    )
    docs = make_df(
        spark,
        enumerate(
            [
                "eureka!",
                "is two plus two four",
                "two plus",
                "one two three four",
                "Eurekas",
            ]
        ),
    )
    assert_same_rows(
        find_leaks(docs, benchmark).drop("version"), [(0, 1, 1.0, 0), (1, 2, 1.0, 1)]
    )


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 50)
    rows = [(1, f"{clean_text} {item}")] * 2 + [
        (1, clean_text),
        (None, item),
        (None, clean_text),
        (None, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    benchmark = with_conflicting_columns(
        make_df(spark, [(5, item), (5, item), (None, item)], "benchmark")
    )
    flagged = flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "item_ids", "words"
    )
    expected = [
        (doc_id, item in (text or ""), [5] * (item in (text or "")), "extra")
        for doc_id, text in rows
    ]
    assert_same_rows(flagged, expected)
    assert_same_rows(
        drop_contaminated_documents(docs, benchmark),
        [row for row in docs.collect() if item not in (row.text or "")],
    )
