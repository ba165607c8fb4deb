from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jamline.llm import tokens
from jamline.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    position_dtype,
)
from jamline.llm.queries import pack_token_rows
from jamline.llm.tokens import Vocabulary, encode_texts
from tests.llm.corpora import (
    make_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return vocabulary.encoding()


@pytest.fixture(scope="module")
def published(vocabulary):
    """Return a reference encoder that uses the split pattern originally published with the vocabulary."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "published",
        pat_str=pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def validate_and_extract_segments(rows, vocabulary, row_length):
    """Validate the layout of packed rows and yield the document ID, offset and token IDs of each segment."""
    input_ids = as_matrix((row.input_ids for row in rows), vocabulary.dtype, row_length)
    position_ids = as_matrix(
        (row.position_ids for row in rows), position_dtype(row_length), row_length
    )
    assert (
        len({(row.shard, row.row_no) for row in rows})
        == len(input_ids)
        == len(position_ids)
    )
    for row, ids, positions in zip(rows, input_ids, position_ids):
        assert (row.cu_seqlens[0], row.cu_seqlens[-1]) == (0, row.n_tokens)
        assert (ids[row.n_tokens :] == vocabulary.end_id).all() and not positions[
            row.n_tokens :
        ].any()
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.offsets, pairwise(row.cu_seqlens), strict=True
        ):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and offset % row_length == 0
            )
            yield doc_id, offset, ids[start:end].tolist()


def test_packed_rows_have_little_padding_and_decode_to_corpus(
    spark, corpus_dir, tmp_path, vocabulary, encoding
):
    pack_token_rows(spark, corpus_dir, target=f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows").collect()
    ids_by_doc = defaultdict(list)
    for doc_id, offset, segment in sorted(
        validate_and_extract_segments(rows, vocabulary, 2048)
    ):
        assert offset == len(ids_by_doc[doc_id])
        ids_by_doc[doc_id] += segment
    assert all(
        ids.index(vocabulary.end_id) == len(ids) - 1 for ids in ids_by_doc.values()
    )
    decoded = {doc_id: encoding.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == {
        doc_id: text or "" for doc_id, text in read_texts(corpus_dir).items()
    }
    assert sum(row.n_tokens for row in rows) >= 0.98 * 2048 * len(rows)


@pytest.mark.parametrize("row_length", [1, 16])
def test_packs_duplicate_rows_and_rows_with_null_ids(
    spark, vocabulary, encoding, row_length
):
    docs = (
        [(1, generate_text(1, 30))] * 3
        + [(None, generate_text(2, 9)), (None, None), (2, "")]
        + [(3, "a b")] * 20
    )
    packed_df = pack_documents(
        with_conflicting_columns(make_df(spark, docs)),
        vocabulary,
        row_length=row_length,
        pool_tokens=40,
    )
    expected = [
        (doc_id, offset, ids[offset : offset + row_length])
        for doc_id, text in docs
        for ids in [[*encoding.encode_ordinary(text or ""), vocabulary.end_id]]
        for offset in range(0, len(ids), row_length)
    ]
    assert sorted(
        validate_and_extract_segments(packed_df.collect(), vocabulary, row_length),
        key=repr,
    ) == sorted(expected, key=repr)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\xa0\u2003'sé1.😀", max_size=12), min_size=1, max_size=4))
def test_encoding_deduplicated_words_matches_encode_ordinary(
    vocabulary, encoding, texts
):
    ids, offsets = encode_texts(pa.array(texts), encoding, vocabulary.dtype)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.text(" \n\r\x1c\x1f\x85\xa0 ​　'sé1.漢", max_size=16), st.sampled_from([0, 100])
)
def test_short_and_long_runs_match_reference_encoder(
    vocabulary, encoding, published, text, long_run_threshold
):
    with patch.object(tokens, "_LONG_RUN", long_run_threshold):
        ids, _ = encode_texts(pa.array([text]), encoding, vocabulary.dtype)
    assert ids.tolist() == published.encode_ordinary(text)


@pytest.mark.parametrize(
    "unit", ["дорога и мир ", "道路は混んでいる。", "QmFzZTY0", "internationalization"]
)
def test_text_without_ascii_word_boundaries_matches_reference_encoder(
    vocabulary, encoding, published, unit
):
    ids, _ = encode_texts(pa.array([unit * 5000]), encoding, vocabulary.dtype)
    assert ids.tolist() == published.encode_ordinary(unit * 5000)


@pytest.mark.parametrize("ending", ["", "é"])
@pytest.mark.parametrize("unit", ["a", "x漢", "\n", " ", "　\t"])
def test_very_long_character_run_round_trips(vocabulary, encoding, unit, ending):
    text = unit * 1_000_000 + ending
    ids, _ = encode_texts(pa.array([text]), encoding, vocabulary.dtype)
    assert encoding.decode(ids.tolist()) == text


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes, int), capacity), sizes)
    ) == sorted(loads)
