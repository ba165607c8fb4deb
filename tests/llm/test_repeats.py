import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from jamline.llm.arrays import to_text_buffer
from jamline.llm.bwt import build_suffix_array
from jamline.llm.queries import remove_repeated_substrings
from jamline.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    replace_random_words,
    make_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed byte ranges and the remaining bytes for each text, in input order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        yield [match.span() for match in re.finditer(b"x+", removed_mask)], bytes(
            b for b, is_removed in zip(data, removed_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, min_length, **options):
    rows = (
        remove_duplicate_substrings(
            make_df(spark, enumerate(texts)), min_length=min_length, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        brute_force_remove_repeats(texts, min_length)
    )


@settings(deadline=None)
@given(
    strings=st.lists(
        st.text("abc", max_size=12).map(str.encode), min_size=1, max_size=8
    )
)
@example(strings=[bytes(range(256)), b"\xff" * 300, b"\xff" * 299 + b"\x00"])
def test_suffix_array_and_lcp_array_match_naive_sort(tmp_path_factory, strings):
    data, offsets = to_text_buffer(pa.array(strings))
    sorted_suffixes = sorted(
        (string[i:], offset + i)
        for string, offset in zip(strings, offsets)
        for i in range(len(string))
    )
    scratch_dir = tmp_path_factory.mktemp("passes")
    suffix_array = build_suffix_array(data, offsets, str(scratch_dir))
    assert suffix_array.starts.tolist() == [start for _, start in sorted_suffixes]
    assert suffix_array.common.tolist() == [
        len(commonprefix(pair))
        for pair in pairwise([b"", *(s for s, _ in sorted_suffixes)])
    ]
    assert not any(scratch_dir.iterdir())


def test_corpus_matches_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    expected = [
        (
            doc_id,
            size := len((text or "").encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_remove_repeats(texts.values(), 100)
        )
    ]
    assert_same_rows(remove_repeated_substrings(spark, corpus_dir), expected)


@pytest.mark.parametrize("collection_size", [4096, 5])
def test_handles_min_length_document_boundaries_and_frequent_substrings(
    spark, collection_size
):
    ascii_text = generate_text(1, 200).encode("ascii", "ignore").decode()
    texts = [
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"<{ascii_text[150:250]}>",
        ascii_text[300:360],
        ascii_text[360:420],
    ]
    texts += [
        ascii_text[:100] + ascii_text[500:600],
        "é" + "y" * 49 + "z" * 50,
        "©" + "y" * 49 + "z" * 50,
    ]
    texts += [
        f"{generate_text(n % 9, 12)} {generate_text(50, 14)} {generate_text(n % 7 + 20, 12)}"
        for n in range(80)
    ]
    texts += [
        replace_random_words(generate_text(60, 150), seed, 2) for seed in range(40)
    ]
    assert_matches_brute_force(spark, texts, 100, collection_size=collection_size)


@pytest.mark.parametrize(
    ("min_length", "alphabet"), [(1, "abcdefghé"), (12, "ab"), (300, "a" * 200 + "b")]
)
def test_random_texts_match_brute_force(spark, min_length, alphabet):
    rng = random.Random(min_length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(5 * min_length)))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, min_length, collection_size=40)


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 40)
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (8, first),
        (8, second),
        (None, None),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_df(spark, rows))
    ).select("doc_id", "kept_bytes", "start")
    expected_bytes = [b"", first.encode(), first.encode(), b"", second.encode(), b""]
    assert_same_rows(
        result_df,
        [
            (doc_id, kept_bytes, "extra")
            for (doc_id, _), kept_bytes in zip(rows, expected_bytes)
        ],
    )
