"""Task-level computations for the set-similarity join of lines: token counts, prefixes and candidate filters."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from jamline.llm.arrays import (
    counts_to_offsets,
    expand_ranges,
    hash_words,
    to_lowercase_buffer,
    mix64,
    run_start_mask,
    slice_by_weight,
)

# Tokens are counted in a fixed number of hash buckets. The join is exact under any token order, so collisions only
# affect performance.
NUM_COUNT_BUCKETS = 1 << 21

# An entry represents one token in a line's prefix. ``rest`` counts the line's tokens from this one onward, ``digest``
# is a hash of the line's full token set, and each token in that set flips one bit of ``parity``.
LINE_DTYPE = np.dtype([("doc", "i8"), ("version", "i4"), ("line_no", "i4")])
ENTRY_DTYPE = np.dtype(
    [
        ("token", "i8"),
        ("line", LINE_DTYPE),
        ("size", "i4"),
        ("rest", "i4"),
        ("digest", "i8"),
        ("parity", "u8", 2),
    ]
)

# A token's entries are paired within a single task unless that would exceed these per-entry limits.
_MAX_PROBES_PER_ENTRY = 128
_MAX_CANDIDATES_PER_ENTRY = 4
_PAIRS_PER_CHUNK = 1 << 17


def token_bucket_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the index of the count bucket for each token hash."""
    return tokens.view(np.int64) & (NUM_COUNT_BUCKETS - 1)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a log scale so that the lookup table fits in the CPU cache."""
    return np.minimum(np.log2(counts + 1) * 5, 255).astype(np.uint8)


def build_prefix_entries(
    batch: pa.RecordBatch, ranks: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build an ``ENTRY_DTYPE`` record for each token in each line's prefix.

    A prefix holds the line's rarest tokens and is long enough that any two similar lines share a prefix token.
    """
    data, bounds = to_lowercase_buffer(batch["text"])
    word_starts, tokens = hash_words(data)
    line_ends = np.flatnonzero(data == ord("\n"))
    n_words = np.diff(np.searchsorted(word_starts, line_ends), prepend=0)
    lines = np.flatnonzero(n_words)

    # Overwrite the hash's top byte with its frequency rank so that sorting puts the rarest tokens first.
    tokens.view(np.uint8)[7::8] = ranks.take(token_bucket_indices(tokens))
    word_bounds = counts_to_offsets(n_words[lines])
    for start, end in zip(word_bounds[:-1].tolist(), word_bounds[1:].tolist()):
        tokens[start:end].sort()
    is_distinct = run_start_mask(tokens)
    is_distinct[word_bounds[:-1]] = True
    tokens = tokens[is_distinct]
    sizes = np.add.reduceat(is_distinct, word_bounds[:-1], dtype=np.int64)
    set_starts = counts_to_offsets(sizes)[:-1]

    line_entries = np.empty(len(lines), ENTRY_DTYPE)
    first_lines = np.searchsorted(line_ends, bounds[:-1])
    rows = np.searchsorted(first_lines, lines, "right") - 1
    for name in ("doc", "version"):
        line_entries["line"][name] = batch[name].to_numpy()[rows]
    line_entries["line"]["line_no"] = lines - first_lines[rows]
    line_entries["size"] = sizes
    line_entries["digest"] = mix64(np.add.reduceat(mix64(tokens), set_starts)).view(
        np.int64
    )
    bits = np.uint64(1) << ((tokens >> 24) & 63)
    upper_bits = bits * ((tokens >> 30) & 1)
    line_entries["parity"][:, 0] = np.bitwise_xor.reduceat(
        bits ^ upper_bits, set_starts
    )
    line_entries["parity"][:, 1] = np.bitwise_xor.reduceat(upper_bits, set_starts)

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    line_indices, positions = expand_ranges(
        np.zeros_like(sizes), sizes - min_overlap + 1
    )
    entries = line_entries.take(line_indices)
    entries["token"] = tokens[set_starts[line_indices] + positions].view(np.int64)
    entries["rest"] = sizes[line_indices] - positions
    return entries


def first_duplicate_indices(entries: np.ndarray) -> np.ndarray:
    """For each entry, return the index of the entry from the earliest line with the same token and token set."""
    keys = entries["token"] ^ entries["digest"]
    order = np.argsort(keys)
    is_repeat = ~run_start_mask(keys[order])
    duplicates = order[is_repeat | np.roll(is_repeat, -1)]
    duplicates = duplicates[
        np.lexsort(
            [
                *(
                    entries["line"][name][duplicates]
                    for name in reversed(LINE_DTYPE.names)
                ),
                keys[duplicates],
            ]
        )
    ]
    fields = (entries["token"], entries["digest"], *entries["parity"].T)
    is_group_start = np.any(
        [run_start_mask(field[duplicates]) for field in fields], axis=0
    )
    first_indices = np.arange(len(entries))
    first_indices[duplicates] = duplicates[is_group_start][
        np.cumsum(is_group_start) - 1
    ]
    return first_indices


def generate_candidate_pairs(
    entries: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair entries that share a token and pass the length, position and parity filters.

    Returns the two sides of the candidate pairs, and the unpaired entries of skewed tokens that exceed the limits.
    """
    numerator, denominator = threshold.as_integer_ratio()
    token_order = np.argsort(entries["token"])
    groups = np.cumsum(run_start_mask(entries["token"][token_order])) - 1
    entries = entries.take(
        token_order[np.argsort(groups << 32 | entries["size"][token_order])]
    )
    sizes = entries["size"].astype(np.int64)
    parity = np.ascontiguousarray(entries["parity"].T)

    # Position filter: the largest set size for which the remaining tokens could still provide the required overlap.
    max_match_size = (
        entries["rest"].astype(np.int64) * (numerator + denominator) // numerator
        - sizes
    )
    indexed = np.flatnonzero(max_match_size >= sizes)
    keys = (groups << 32 | sizes)[indexed]
    probe_starts = np.searchsorted(
        keys, groups << 32 | -(-sizes * numerator // denominator)
    )
    probe_ends = np.searchsorted(
        keys, groups << 32 | np.minimum(max_match_size, sizes), "right"
    )
    n_probes = np.maximum(
        np.minimum(probe_ends, counts_to_offsets(max_match_size >= sizes)[:-1])
        - probe_starts,
        0,
    )
    n_entries = np.bincount(groups)
    is_skewed = np.bincount(groups, n_probes) > _MAX_PROBES_PER_ENTRY * n_entries
    n_probes[is_skewed[groups]] = 0

    pairs = [np.empty((2, 0), np.int64)]
    for chunk in slice_by_weight(n_probes, _PAIRS_PER_CHUNK):
        larger, smaller = expand_ranges(probe_starts[chunk], n_probes[chunk])
        larger, smaller = larger + chunk.start, indexed[smaller]
        hamming_distance = sum(
            np.bitwise_count(word[larger] ^ word[smaller]) for word in parity
        ).astype(np.int64)
        scaled_limit = (denominator - numerator) * (sizes[larger] + sizes[smaller])
        is_candidate = (
            hamming_distance * (denominator + numerator) <= scaled_limit
        ) & (sizes[larger] <= max_match_size[smaller])
        pairs.append(np.stack([larger[is_candidate], smaller[is_candidate]]))
    larger, smaller = np.concatenate(pairs, axis=1)
    is_skewed |= (
        np.bincount(groups[larger], minlength=len(n_entries))
        > _MAX_CANDIDATES_PER_ENTRY * n_entries
    )
    keep_mask = ~is_skewed[groups[larger]]
    return (
        entries.take(larger[keep_mask]),
        entries.take(smaller[keep_mask]),
        entries.compress(is_skewed[groups]),
    )


def are_similar(first: bytes, second: bytes, threshold: Fraction) -> bool:
    """Return whether two lines meet the Jaccard threshold, comparing their unhashed word sets."""
    a = set(first.lower().split())
    b = set(second.lower().split())
    overlap = len(a & b)
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )
