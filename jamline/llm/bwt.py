"""Column-wise suffix array construction for a collection of short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP Construction for Next-Generation
Sequencing Datasets"). Pass ``j`` inserts the suffix of length ``j`` of every string. Each pass reads the
Burrows-Wheeler transform (BWT) and the longest common prefix (LCP) array sequentially from a spill file and writes
the extended arrays to a new one.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

# Precedes the first symbol of every string. Byte values are mapped to symbols starting at 1.
_SENTINEL = 0


class SuffixArray(NamedTuple):
    """The non-empty suffixes of a string collection in ascending order, with ties broken by string index.

    Attributes:
        starts: Byte offset of each suffix in the concatenated strings.
        common: LCP length between each suffix and its predecessor. A match never crosses a string boundary.
    """

    starts: np.ndarray
    common: np.ndarray


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, spill_dir: str
) -> SuffixArray:
    """Sort the suffixes of the strings ``data[offsets[i] : offsets[i + 1]]``.

    Spill files are written to a temporary subdirectory of ``spill_dir``, a path or URI that Arrow can write to, and
    are deleted afterwards. Runtime is proportional to the collection size times the length of its longest string.
    """
    n_strings = len(offsets) - 1
    max_length = int(np.diff(offsets).max(initial=0))
    byte_to_symbol = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols = np.insert(
        byte_to_symbol.astype(np.min_scalar_type(byte_to_symbol[-1]))[data],
        offsets[:-1],
        _SENTINEL,
    )
    # For each active string: the BWT position of its last inserted suffix, and the index of the preceding symbol.
    positions = np.arange(n_strings)
    cursors = offsets[1:] + np.arange(n_strings)
    with _open_spill_files(spill_dir) as spill_files:
        spill_files.write(
            symbols[cursors], np.zeros(n_strings, np.min_scalar_type(max_length))
        )
        for _ in range(max_length):
            is_active = symbols[cursors] != _SENTINEL
            positions, cursors = positions[is_active], cursors[is_active] - 1
            bwt, lcp = spill_files.read()
            order, positions, prev_lcp, next_lcp = _extend_suffixes(
                bwt, lcp, positions, n_strings
            )
            cursors = cursors[order]
            spill_files.write(
                *_insert_symbols(
                    bwt, lcp, positions, symbols[cursors], prev_lcp, next_lcp
                )
            )
        bwt, lcp = spill_files.read()
    return SuffixArray(
        _recover_suffix_offsets(bwt, offsets)[n_strings:], lcp[n_strings:]
    )


class _SpillFiles:
    """Stores the arrays of the latest pass in a file that is written once and deleted after it is read."""

    def __init__(self, filesystem: FileSystem, spill_dir: str):
        self._files = filesystem
        self._path = f"{spill_dir}/arrays"
        self._layout: list[tuple[np.dtype, int]] = []

    def write(self, *arrays: np.ndarray) -> None:
        self._layout = [(array.dtype, array.nbytes) for array in arrays]
        with self._files.open_output_stream(self._path) as stream:
            for array in arrays:
                stream.write(array)

    def read(self) -> list[np.ndarray]:
        with self._files.open_input_stream(self._path) as stream:
            arrays = [
                np.frombuffer(stream.read_buffer(n_bytes), dtype)
                for dtype, n_bytes in self._layout
            ]
        self._files.delete_file(self._path)
        return arrays


@contextmanager
def _open_spill_files(parent: str) -> Iterator[_SpillFiles]:
    filesystem, path = FileSystem.from_uri(parent)
    temp_dir = f"{path}/suffixes-{uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield _SpillFiles(filesystem, temp_dir)
    finally:
        filesystem.delete_dir(temp_dir)


def _extend_suffixes(
    bwt: np.ndarray, lcp: np.ndarray, positions: np.ndarray, n_strings: int
) -> tuple[np.ndarray, ...]:
    """Extend the suffix at each of the ascending ``positions`` by prepending its BWT symbol.

    Returns the sort order of the extended suffixes and, in that order, their new positions and their LCP lengths
    with their new predecessor and successor.
    """
    symbol_order = np.argsort(bwt, kind="stable")
    is_extended = np.zeros(len(bwt), bool)
    is_extended[positions] = True
    order = np.argsort(bwt[positions], kind="stable")
    ranks = np.empty_like(positions)
    ranks[order] = np.flatnonzero(is_extended.take(symbol_order))

    # The neighbours of cS are cR and cT, where R and T are the nearest suffixes on either side of S also preceded by c.
    prev_pos = symbol_order[ranks - 1]
    next_pos = symbol_order[(ranks + 1) % len(bwt)]
    has_prev = (prev_pos < positions) & (bwt[prev_pos] == bwt[positions])
    has_next = (next_pos > positions) & (bwt[next_pos] == bwt[positions])
    range_bounds = [
        np.where(has_prev, prev_pos, positions),
        positions,
        np.where(has_next, next_pos, positions),
    ]
    min_lcp = np.minimum.reduceat(
        np.append(lcp, lcp[:1]), np.stack(range_bounds, axis=1).ravel() + 1
    )
    prev_lcp = (min_lcp[0::3] + 1) * has_prev
    next_lcp = (min_lcp[1::3] + 1) * has_next

    n_finished = n_strings - len(positions)
    return (
        order,
        ranks[order] + n_strings - n_finished,
        prev_lcp[order],
        next_lcp[order],
    )


def _insert_symbols(
    bwt: np.ndarray,
    lcp: np.ndarray,
    positions: np.ndarray,
    symbols: np.ndarray,
    prev_lcp: np.ndarray,
    next_lcp: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    size = len(bwt) + len(positions)
    is_existing = np.ones(size, bool)
    is_existing[positions] = False
    new_bwt = np.empty(size, bwt.dtype)
    new_lcp = np.empty(size + 1, lcp.dtype)
    new_bwt[is_existing] = bwt
    new_bwt[positions] = symbols
    new_lcp[:size][is_existing] = lcp
    new_lcp[positions + 1] = next_lcp
    new_lcp[positions] = prev_lcp
    return new_bwt, new_lcp[:size]


def _recover_suffix_offsets(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover the start offset of each suffix by traversing every string backwards with the final BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    starts = np.empty(len(bwt), np.int64)
    positions = np.arange(len(offsets) - 1)
    suffix_offsets = offsets[1:]
    while len(positions):
        starts[positions] = suffix_offsets
        is_active = bwt[positions] != _SENTINEL
        positions = lf_mapping[positions[is_active]]
        suffix_offsets = suffix_offsets[is_active] - 1
    return starts
