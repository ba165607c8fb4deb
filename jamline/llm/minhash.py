"""Task-level computations on shingle sets: MinHash half-keys, parity bitmaps and exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from jamline.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    to_lowercase_buffer,
    mix64,
    run_start_mask,
)

SKETCH_SCHEMA = "n_shingles bigint, digest binary, halves array<bigint>, parity binary"

_SKETCH_TYPES = {
    "n_shingles": pa.int64(),
    "digest": pa.binary(),
    "halves": pa.list_(pa.int64()),
    "parity": pa.binary(),
}
_SHINGLES_PER_CHUNK = 2048
_MIN_PARITY_BITS = 256


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        similarity: Minimum Jaccard similarity between the shingle sets of two near duplicates. It is interpreted
            as a decimal, so a pair exactly at the threshold matches.
        shingle_words: Number of words per shingle. A text with fewer words forms a single shingle.
        half_key_hashes: Number of minhashes per half-key. An LSH table key has twice as many.
        miss_rate: Maximum probability that a pair exactly at the threshold shares no table key (a false negative).
    """

    similarity: float = 0.8
    shingle_words: int = 5
    half_key_hashes: int = 3
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not (0.5 < self.similarity <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "similarity must be above 0.5 and at most 1, and miss_rate between 0 and 1"
            )
        if self.shingle_words < 1 or self.half_key_hashes < 1:
            raise ValueError("shingle_words and half_key_hashes must be positive")

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(1_000_000)

    @property
    def n_halves(self) -> int:
        """The minimum number of half-keys for a pair at the threshold to share two, within ``miss_rate``."""
        p_match = self.similarity**self.half_key_hashes
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.miss_rate
        )


def sketch_texts(texts: pa.Array, settings: MinHashSettings) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns. A text without words gets 0 shingles and nulls in the other columns."""
    n_hashes = settings.n_halves * settings.half_key_hashes
    multipliers = (
        mix64(
            np.arange(1, n_hashes + settings.shingle_words + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        | 1
    )
    permutations = multipliers[:n_hashes]
    word_multipliers = multipliers[n_hashes:]
    data, bounds = to_lowercase_buffer(texts)
    word_starts, word_hashes = hash_words(data)

    def compute_sketch(words: np.ndarray) -> tuple:
        if not len(words):
            return 0, None, None, None
        hashes = np.sort(mix64(np.correlate(words, word_multipliers[: len(words)])))
        shingles = hashes[run_start_mask(hashes)]
        chunk_starts = range(0, len(shingles), _SHINGLES_PER_CHUNK)
        chunk_mins = [
            np.outer(permutations, shingles[i : i + _SHINGLES_PER_CHUNK]).min(axis=1)
            for i in chunk_starts
        ]
        half_keys = (
            mix64(np.min(chunk_mins, axis=0))
            .reshape(-1, settings.half_key_hashes)
            .sum(axis=1)
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            half_keys.view(np.int64),
            _parity_bitmap(shingles),
        )

    sketches = [
        compute_sketch(word_hashes[a:b])
        for a, b in pairwise(np.searchsorted(word_starts, bounds).tolist())
    ]
    return {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(_SKETCH_TYPES.items(), zip(*sketches))
    }


def symmetric_difference_lower_bounds(
    left: list[bytes], right: list[bytes]
) -> np.ndarray:
    """For each pair of parity bitmaps, return a lower bound on the size of their sets' symmetric difference."""
    lower_bounds = np.zeros((len(left), len(right)), np.int64)
    right_groups = _group_bitmaps_by_width(right)
    for rows, left_words in _group_bitmaps_by_width(left):
        for columns, right_words in right_groups:
            width = min(left_words.shape[1], right_words.shape[1])
            a, b = (
                np.bitwise_xor.reduce(m.reshape(len(m), -1, width), axis=1)
                for m in (left_words, right_words)
            )
            for row, words in zip(rows, a):
                lower_bounds[row, columns] = np.bitwise_count(b ^ words).sum(axis=1)
    return lower_bounds


def are_similar(first: bytes, second: bytes, settings: MinHashSettings) -> bool:
    """Return whether two texts meet the Jaccard threshold, comparing their full, unhashed shingle sets."""
    a, b = (_shingle_set(text, settings.shingle_words) for text in (first, second))
    overlap = len(a & b)
    return overlap > 0 and overlap >= settings.threshold * (len(a) + len(b) - overlap)


def _shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit. Its power-of-two size lets it XOR-fold to any smaller one."""
    n_bits = max(_MIN_PARITY_BITS, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def _group_bitmaps_by_width(
    bitmaps: list[bytes],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group bitmaps by width, returning each group's indices and a matrix of its 64-bit words."""
    groups: dict[int, list[int]] = {}
    for index, bitmap in enumerate(bitmaps):
        groups.setdefault(len(bitmap), []).append(index)
    return [
        (
            np.array(indices),
            np.frombuffer(b"".join(bitmaps[i] for i in indices), np.uint64).reshape(
                len(indices), -1
            ),
        )
        for indices in groups.values()
    ]
