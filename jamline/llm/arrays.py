"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Texts are processed in slices of this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the unsigned bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | (codes - 0x09 < 5)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert ``n`` run lengths to ``n + 1`` offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` and return each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Group items into consecutive slices of about ``target_weight`` each. An oversized item is never split."""
    slice_starts = np.flatnonzero(
        run_start_mask(np.cumsum(weights, dtype=np.int64) // target_weight)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(weights)])
    )


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], max_bytes):
            yield batch[row_slice]


def to_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a contiguous array, split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lowercase_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_text_buffer`, but lowercase ASCII letters and append a line feed to every text."""
    data, offsets = to_text_buffer(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    data |= (data - ord("A") < 26).view(np.uint8) << 5
    return data, offsets + np.arange(len(offsets))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and a 64-bit hash of every word in a byte buffer."""
    boundaries = np.flatnonzero(np.diff(is_whitespace(data), prepend=True, append=True))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    u64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = (
        u64_windows[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * GOLDEN_GAMMA

    long_words = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_words] - 1) // 8
    range_indices, block_idx = expand_ranges(np.ones_like(n_blocks), n_blocks)
    word_idx = long_words[range_indices]
    blocks = (
        u64_windows[starts[word_idx] + 8 * block_idx]
        & _LEADING_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(blocks + block_idx.view(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(n_blocks)[:-1],
    )
    return starts, mix64(hashes)
