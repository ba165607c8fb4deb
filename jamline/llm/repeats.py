"""Exact substring deduplication using distributed suffix sorting.

A window is a ``min_length``-byte substring of a document. Its anchor (minimizer) is its short substring with the
smallest hash, and consecutive windows sharing an anchor form a segment. Equal windows have equal anchors, so the
corpus partitions into independent collections of short strings, which suits column-wise suffix sorting:

1. Initially only segment hashes are shuffled. A segment with a unique anchor cannot contain a duplicate.
2. Identical segments (same 64-bit digest and 64-bit anchor) are deduplicated, keeping the first occurrence.
3. The distinct segments of each anchor are fetched and suffix-sorted, skipping those in which every window has a
   unique substring. Among adjacent suffixes sharing ``min_length`` bytes, all but the earliest are duplicates.
4. A skewed anchor with too many distinct segments for one task is split into single windows and handled by step 2.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jamline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    split_batches,
    mix64,
    run_start_mask,
    to_text_buffer,
)
from jamline.llm.bwt import build_suffix_array
from jamline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    stage,
    join_on_document_key,
)
from jamline.llm.expressions import indices, let, null_to_empty
from jamline.sources.filesystem import SharedPath
from jamline.sources.scratch import create_working_folder

_SPAN_COLUMNS = [*DOC_KEY, "start", "end"]
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"
_ANCHOR_BYTES = 32
_WINDOWS_PER_BLOCK = 1 << 15
_SEGMENT_BATCH_BYTES = 4 << 20
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)


def remove_duplicate_substrings(
    docs: DataFrame, *, min_length: int = 100, collection_size: int = 4096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that also occurs earlier in the corpus.

    Matches never cross document boundaries, may overlap their earlier occurrence, and are computed on the original
    input. Adds ``removed``, the maximal byte ranges as ``start`` and exclusive ``end``, and ``kept_bytes``, the
    remaining bytes concatenated. ``kept_bytes`` is binary because a range may split a multi-byte character. Null
    text is treated as empty, and text shorter than ``min_length`` is unchanged. See the package documentation for
    how null ids and duplicate rows are handled.

    ``collection_size`` is the approximate number of segments suffix-sorted together. It does not affect the result.
    """
    if min_length < 1 or collection_size < 1:
        raise ValueError("min_length and collection_size must be positive")
    spans = _find_duplicate_spans(select_keyed_texts(docs), min_length, collection_size)
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    removals = stage(
        spans_by_doc.select(
            *DOC_KEY, let(F.col("spans"), _merge_spans).alias("removed")
        )
    )
    text_bytes = null_to_empty(F.col("text")).cast("binary")
    return join_on_document_key(
        docs,
        removals,
        lambda match: {
            "removed": F.coalesce(match["removed"], F.array()),
            "kept_bytes": F.when(match.isNull(), text_bytes).otherwise(
                let(text_bytes, lambda b: _remove_spans(b, match["removed"]))
            ),
        },
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, collection_size: int
) -> DataFrame:
    """Return byte ranges that together cover exactly the duplicate windows."""
    segments = stage(
        _split_into_segments(
            texts.withColumn("start", F.lit(0)), min_length, _anchor_length(min_length)
        )
    )
    distinct_segments, duplicate_spans = _deduplicate_segments(
        stage(segments.join(_find_shared_anchors(segments), "anchor", "left_semi"))
    )
    candidates = stage(
        _attach_segment_bytes(
            distinct_segments.join(_find_shared_anchors(distinct_segments), "anchor"),
            texts,
        )
    )

    is_skewed = F.col("n_pieces") > collection_size
    counts = dict(candidates.groupBy(is_skewed).count().collect())
    spans = duplicate_spans
    if n_sortable := counts.get(False):
        n_collections = -(-n_sortable // collection_size)
        spans = spans.unionByName(
            stage(
                _find_spans_by_suffix_sort(
                    candidates.filter(~is_skewed), min_length, n_collections
                )
            )
        )
    if counts.get(True):
        windows = stage(
            _split_into_segments(
                candidates.filter(is_skewed), min_length, anchor_length=min_length
            )
        )
        spans = spans.unionByName(_deduplicate_segments(windows)[1])
    return spans


def _anchor_length(min_length: int) -> int:
    return min(_ANCHOR_BYTES, (min_length + 1) // 2)


def _find_shared_anchors(segments: DataFrame) -> DataFrame:
    return stage(
        segments.groupBy("anchor")
        .agg(F.count("*").alias("n_pieces"))
        .filter(F.col("n_pieces") > 1)
    )


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment and the spans of its duplicates."""
    first_occurrences = stage(
        segments.groupBy("anchor", "digest").agg(
            F.min(F.struct(*_SPAN_COLUMNS)).alias("first")
        )
    )
    duplicates = segments.join(first_occurrences, ["anchor", "digest"]).filter(
        F.struct(*_SPAN_COLUMNS) > F.col("first")
    )
    return first_occurrences.select("anchor", "first.*"), duplicates.select(
        *_SPAN_COLUMNS
    )


def _attach_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``text``, joining each document only once regardless of its segment count."""
    segments_by_doc = segments.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("anchor", "n_pieces", "start", "end")).alias("pieces")
    )

    def slice_segments(text_bytes: Column) -> Column:
        return F.transform(
            "pieces",
            lambda seg: seg.withField(
                "text", _slice_bytes(text_bytes, seg["start"], seg["end"])
            ),
        )

    matched_docs = texts.join(segments_by_doc, DOC_KEY).dropDuplicates(DOC_KEY)
    return matched_docs.select(
        *DOC_KEY, F.inline(let(F.col("text").cast("binary"), slice_segments))
    )


def _split_into_segments(
    texts: DataFrame, min_length: int, anchor_length: int
) -> DataFrame:
    """Return each segment's ``anchor``, ``digest`` and span. Input ``start`` is the text's document byte offset."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SEGMENT_BATCH_BYTES):
            data, offsets = to_text_buffer(batch["text"])
            block_starts = range(0, len(data) - min_length + 1, _WINDOWS_PER_BLOCK)
            if blocks := [
                _segment_block(data, offsets, block_start, min_length, anchor_length)
                for block_start in block_starts
            ]:
                anchors, digests, rows, starts, ends = map(np.concatenate, zip(*blocks))
                shift = (batch["start"].to_numpy() - offsets[:-1])[rows]
                hashes = {
                    "anchor": anchors.view(np.int64),
                    "digest": digests.view(np.int64),
                }
                yield pa.record_batch(
                    hashes | _span_columns(batch, rows, starts + shift, ends + shift)
                )

    return texts.select(*DOC_KEY, "start", "text").mapInArrow(
        segment_batches, f"anchor bigint, digest bigint, {_SPAN_SCHEMA}"
    )


def _segment_block(
    data: np.ndarray,
    offsets: np.ndarray,
    block_start: int,
    min_length: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the anchors, digests, row indices, starts and ends of the segments in one block of windows."""
    block = data[block_start : block_start + _WINDOWS_PER_BLOCK + min_length - 1]
    hashes = _hash_substrings(block, anchor_length)
    # Pack the position into the low bits so that ties go to the leftmost anchor and its position is recoverable.
    position_mask = np.uint64((1 << (_WINDOWS_PER_BLOCK + min_length).bit_length()) - 1)
    packed_hashes = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(
        packed_hashes, min_length - anchor_length + 1, np.minimum
    )

    is_boundary = run_start_mask(minimizers)
    text_boundaries = np.concatenate([offsets, offsets - min_length + 1]) - block_start
    is_boundary[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(minimizers))]
    ] = True
    starts = np.flatnonzero(is_boundary)
    ends = np.append(starts[1:], len(minimizers)) + min_length - 1
    rows = np.searchsorted(offsets, starts + block_start, "right") - 1
    within_text = ends + block_start <= offsets[rows + 1]
    rows, starts, ends = rows[within_text], starts[within_text], ends[within_text]

    block_bytes = block.tobytes()
    digests = np.array(
        [
            xxh3_64_intdigest(block_bytes[a:b])
            for a, b in zip(starts.tolist(), ends.tolist())
        ],
        np.uint64,
    )
    return (
        hashes[minimizers[starts] & position_mask],
        digests,
        rows,
        starts + block_start,
        ends + block_start,
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined halves may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    return _rolling_reduce(
        _BYTE_HASHES.take(data),
        length,
        lambda left, right: (left ^ (left >> 29)) * GOLDEN_GAMMA + right,
    )


def _filter_candidate_segments(segments: pa.Table, min_length: int) -> pa.Table:
    """Keep segments with a window whose anchor-length substrings all occur, by hash, elsewhere in ``segments``."""
    data, offsets = to_text_buffer(segments["text"].combine_chunks())
    anchor_length = _anchor_length(min_length)
    buckets = (
        _hash_substrings(data, anchor_length) * GOLDEN_GAMMA
        >> (63 - len(data).bit_length())
    ).view(np.int64)
    is_candidate = _rolling_reduce(
        np.bincount(buckets)[buckets] > 1,
        min_length - anchor_length + 1,
        np.logical_and,
    )
    prefix_counts = counts_to_offsets(is_candidate)
    return segments.filter(
        prefix_counts[offsets[1:] - min_length + 1] > prefix_counts[offsets[:-1]]
    )


def _find_spans_by_suffix_sort(
    segments: DataFrame, min_length: int, n_collections: int
) -> DataFrame:
    """Find the spans of duplicate windows by hash-partitioning segments on anchor and suffix-sorting each group."""
    work_dir = SharedPath(
        segments.sparkSession, create_working_folder(segments.sparkSession)
    ).uri

    def find_duplicates(table: pa.Table) -> pa.Table:
        table = _filter_candidate_segments(table, min_length).sort_by(
            [(name, "ascending") for name in _SPAN_COLUMNS]
        )
        data, offsets = to_text_buffer(table["text"].combine_chunks())
        suffixes = build_suffix_array(data, offsets, work_dir)
        # Segments are sorted in corpus order, so the minimum start among equal windows is the first occurrence.
        is_group_start = suffixes.common < min_length
        earliest = np.minimum.reduceat(suffixes.starts, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[suffixes.starts[suffixes.starts != earliest]] = True

        is_boundary = np.append(run_start_mask(is_duplicate), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1][is_duplicate[boundaries[:-1]]]
        stops = boundaries[1:][is_duplicate[boundaries[:-1]]]
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = (table["start"].to_numpy() - offsets[:-1])[rows]
        return pa.table(
            _span_columns(table, rows, starts + shift, stops + shift + min_length - 1)
        )

    collections = segments.select(
        *_SPAN_COLUMNS,
        "text",
        F.pmod(F.xxhash64("anchor"), n_collections).alias("collection"),
    )
    return collections.groupBy("collection").applyInArrow(find_duplicates, _SPAN_SCHEMA)


def _span_columns(
    batch: pa.RecordBatch | pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    keys = {name: batch[name].to_numpy()[rows] for name in DOC_KEY}
    return keys | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. No two spans share a window, so their ends are also sorted."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    def slice_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
        return _slice_bytes(
            text_bytes,
            start,
            F.coalesce(F.get(spans, i)["start"], F.length(text_bytes)),
        ).cast("string")

    return F.concat_ws("", F.transform(indices(F.size(spans) + 1), slice_gap)).cast(
        "binary"
    )


def _slice_bytes(text_bytes: Column, start: Column, end: Column) -> Column:
    return F.substr(text_bytes, start + 1, end - start)
