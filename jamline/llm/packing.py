"""Pack token ids into fixed-length rows (Ding et al., "Fewer Truncations Improve Language Modeling").

Each task tokenizes its documents, buffers them into pools of bounded size and packs each pool using best-fit
decreasing. There is no shuffle, so a large source or group of duplicates cannot cause skew; the trade-off is that
which documents share a row depends on the input partitioning. A packed row contains:

- ``shard``, ``row_no``: the id of the partition that produced the row, and the row's index within it;
- ``n_tokens``: the number of non-padding tokens;
- ``input_ids``: one row of the token id matrix, in the vocabulary's ``dtype``, padded with its end token;
- ``position_ids``: positions in ``position_dtype`` that restart at every segment and are 0 in the padding;
- ``cu_seqlens``: 0 followed by the cumulative segment lengths, as expected by attention kernels;
- ``doc_ids``, ``offsets``: each segment's document id and its starting token offset in that document.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_ranges,
    split_batches,
    slice_by_weight,
)
from jamline.llm.tokens import Vocabulary, encode_texts
from jamline.sources.scratch import write_table

PACKED_SCHEMA = (
    "shard int, row_no bigint, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, offsets array<bigint>"
)

_ENCODE_BATCH_BYTES = 4 << 20
_OUTPUT_BATCH_TOKENS = 1 << 20


class CapacityTree:
    """Segment tree that indexes open rows by free space to find the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_free = [0] * (2 * self._first_leaf)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free_space: int) -> None:
        """Register a row with the given amount of free space."""
        self._rows[free_space].append(row)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest row that fits ``size`` and return ``(row, free_space)``, or None if no row fits."""
        if self._most_free[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_free[2 * node] < size)
        free_space = node - self._first_leaf
        row = self._rows[free_space].pop()
        if not self._rows[free_space]:
            self._set_leaf(free_space, 0)
        return row, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_free[node] != value:
            self._most_free[node] = value
            value = max(value, self._most_free[node ^ 1])
            node //= 2


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's row under best-fit decreasing bin packing. Sizes must be between 1 and ``capacity``."""
    open_rows, n_rows = CapacityTree(capacity), 0
    rows = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        row, free_space = open_rows.take_tightest(size) or (n_rows, capacity)
        open_rows.add(row, free_space - size)
        rows[item], n_rows = row, max(n_rows, row + 1)
    return rows


def position_dtype(row_length: int) -> np.dtype:
    """Return the little-endian dtype used to store position ids for rows of this length."""
    return np.dtype("<u2" if row_length <= 1 << 16 else "<u4")


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    row_length: int = 2048,
    pool_tokens: int = 1 << 22
) -> DataFrame:
    """Tokenize whole documents and pack them into rows, as described in the module docstring.

    The end token is appended to every document, so a null or empty text becomes a segment of just that token. Only
    documents longer than a row are split, into full rows and a remainder, and no tokens are dropped. Every input
    row is packed, including duplicates and rows with a null id; segments of equal length keep their input order.
    Invalid UTF-8 is replaced with U+FFFD. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if row_length < 1 or pool_tokens < 1:
        raise ValueError("row_length and pool_tokens must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, n_rows = TaskContext.get().partitionId(), 0
        for pool in _iter_token_pools(batches, vocabulary, pool_tokens):
            for columns in _pack_pool(pool, row_length, vocabulary.end_id):
                row_no = n_rows + np.arange(len(columns["n_tokens"]))
                n_rows += len(row_no)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(row_no), shard, np.int32),
                        "row_no": row_no,
                        **columns,
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(pack_partition, PACKED_SCHEMA)


def write_packed(
    docs: DataFrame, vocabulary: Vocabulary, path: str, *, row_length: int = 2048
) -> DataFrame:
    """Pack documents into a new Parquet table and return it. Use :func:`as_matrix` to decode its binary columns."""
    return write_table(pack_documents(docs, vocabulary, row_length=row_length), path)


def as_matrix(rows: Iterable[bytes], dtype: np.dtype, row_length: int) -> np.ndarray:
    """Decode ``input_ids`` or ``position_ids`` values into a matrix for training."""
    return np.frombuffer(b"".join(rows), dtype).reshape(-1, row_length)


@dataclass(frozen=True)
class _TokenPool:
    """Tokenized documents, stored as concatenated token ids and a token count per document."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, pool_tokens: int
) -> Iterator[_TokenPool]:
    encoding = vocabulary.encoding()
    parts = []
    n_tokens = 0
    for batch in split_batches(batches, min(_ENCODE_BATCH_BYTES, 4 * pool_tokens)):
        ids, bounds = encode_texts(batch["text"], encoding, vocabulary.dtype)
        parts.append(
            _TokenPool(
                batch["doc_id"],
                np.insert(ids, bounds[1:], vocabulary.end_id),
                np.diff(bounds) + 1,
            )
        )
        n_tokens += len(parts[-1].ids)
        if n_tokens >= pool_tokens:
            yield _merge_pools(parts)
            parts, n_tokens = [], 0
    if parts:
        yield _merge_pools(parts)


def _merge_pools(parts: list[_TokenPool]) -> _TokenPool:
    return _TokenPool(
        pa.concat_arrays([part.doc_ids for part in parts]),
        np.concatenate([part.ids for part in parts]),
        np.concatenate([part.lengths for part in parts]),
    )


def _pack_pool(
    pool: _TokenPool, row_length: int, pad_id: int
) -> Iterator[dict[str, pa.Array]]:
    doc_indices, segment_no = expand_ranges(
        np.zeros_like(pool.lengths), -(-pool.lengths // row_length)
    )
    offsets = segment_no * row_length
    sizes = np.minimum(pool.lengths[doc_indices] - offsets, row_length)
    starts = counts_to_offsets(pool.lengths)[doc_indices] + offsets
    rows = best_fit_decreasing(sizes, row_length)
    segments_by_row = np.argsort(rows, kind="stable")
    row_bounds = counts_to_offsets(np.bincount(rows))
    for chunk in slice_by_weight(
        np.full(len(row_bounds) - 1, row_length), _OUTPUT_BATCH_TOKENS
    ):
        segments = segments_by_row[row_bounds[chunk.start] : row_bounds[chunk.stop]]
        bounds = row_bounds[chunk.start : chunk.stop + 1] - row_bounds[chunk.start]
        yield {
            **_build_packed_columns(
                pool.ids, starts[segments], sizes[segments], bounds, row_length, pad_id
            ),
            "doc_ids": pa.ListArray.from_arrays(
                bounds, pool.doc_ids.take(doc_indices[segments])
            ),
            "offsets": pa.ListArray.from_arrays(bounds, offsets[segments]),
        }


def _build_packed_columns(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    bounds: np.ndarray,
    row_length: int,
    pad_id: int,
) -> dict[str, pa.Array]:
    """Copy the segments ``ids[start : start + size]`` into padded rows; row ``r`` begins with segment ``bounds[r]``."""
    n_rows = len(bounds) - 1
    rows = np.repeat(np.arange(n_rows), np.diff(bounds))
    cumulative_sizes = counts_to_offsets(sizes)
    ends = (cumulative_sizes[1:] - cumulative_sizes[bounds[rows]]).astype(np.int32)
    position_range = np.arange(row_length, dtype=position_dtype(row_length))
    input_ids = np.full((n_rows, row_length), pad_id, ids.dtype)
    positions = np.zeros((n_rows, row_length), position_range.dtype)
    for row, end, start, size in zip(
        rows.tolist(), ends.tolist(), starts.tolist(), sizes.tolist()
    ):
        input_ids[row, end - size : end] = ids[start : start + size]
        positions[row, end - size : end] = position_range[:size]
    row_no = np.arange(n_rows + 1)
    return {
        "n_tokens": pa.array(ends[bounds[1:] - 1]),
        "input_ids": to_binary_array(input_ids, row_no * input_ids[0].nbytes),
        "position_ids": to_binary_array(positions, row_no * positions[0].nbytes),
        "cu_seqlens": pa.ListArray.from_arrays(
            bounds + row_no, np.insert(ends, bounds[:-1], 0)
        ),
    }
