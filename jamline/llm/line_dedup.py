"""Remove near-duplicate lines with an exact set-similarity join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection". Tokens are ordered by corpus
frequency, and only each line's prefix (its rarest few tokens) is shuffled. Lines that share a prefix token are
filtered by length, position and a parity bitmap, none of which causes false negatives, and then verified word by
word. Lines with identical token sets, identified by that bitmap and a 64-bit hash, are represented by their first
occurrence.

Skewed tokens that occur in many lines, such as boilerplate, are handled by :mod:`jamline.llm.crowded_tokens`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.llm.arrays import (
    to_binary_array,
    hash_words,
    split_batches,
    to_lowercase_buffer,
    mix64,
    run_start_mask,
    to_text_buffer,
)
from jamline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    stage,
    join_on_document_key,
)
from jamline.llm.crowded_tokens import match_skewed_tokens, pair_with_earliest
from jamline.llm.expressions import indices, let
from jamline.llm.prefix_filter import (
    NUM_COUNT_BUCKETS,
    ENTRY_DTYPE,
    LINE_DTYPE,
    are_similar,
    token_bucket_indices,
    first_duplicate_indices,
    generate_candidate_pairs,
    build_prefix_entries,
    quantize_counts,
)

_LINE_KEY_TYPE = f"struct<{DOC_KEY_SCHEMA}, line_no int>"
_FILTERED_SCHEMA = f"role tinyint, line {_LINE_KEY_TYPE}, partner {_LINE_KEY_TYPE}, token bigint, size int, rest int, low bigint, high bigint"
# Values of the ``role`` column: a duplicate of an earlier line, a candidate pair, or an entry for a skewed token.
_COPY, _PAIR, _CROWDED = range(3)
_NUM_COUNT_SHARDS = 256
_SHUFFLE_BATCH_BYTES = 8 << 20
# Each join cell of a skewed token compares about this many pairs per unit of ``bucket_size``.
_CELL_PAIRS_PER_ENTRY = 64


def remove_similar_lines(
    docs: DataFrame, *, similarity: float = 0.8, bucket_size: int = 100_000
) -> DataFrame:
    """Remove each line of ``text`` whose word set has at least this Jaccard ``similarity`` to any earlier line.

    Lines are split on line feeds, and only ASCII letters are compared case-insensitively. Lines are ordered by
    document, then by line number, and a removed line can still match later ones. Adds ``removed_lines``, the
    zero-based numbers of the removed lines. Lines without words are kept, as are null and empty texts. See the package
    documentation for how null ids and duplicate rows are handled.

    ``bucket_size`` is the approximate number of prefix tokens paired in one step. It does not affect the result.
    """
    if not 0 < similarity <= 1 or bucket_size < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and bucket_size positive"
        )
    duplicates = _find_duplicate_lines(
        select_keyed_texts(docs),
        Fraction(similarity).limit_denominator(10_000),
        bucket_size,
    )
    removals = stage(
        duplicates.select("line.*")
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def rebuild_text(lines: Column) -> Column:
            retained_line_nos = F.array_except(indices(F.size(lines)), removal["lines"])
            return F.concat_ws(
                "\n", F.transform(retained_line_nos, lambda line_no: lines[line_no])
            )

        return {
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                let(F.split("text", "\n"), rebuild_text)
            ),
            "removed_lines": F.coalesce(removal["lines"], F.array()),
        }

    return join_on_document_key(docs, removals, build_output_columns)


def _find_duplicate_lines(
    texts: DataFrame, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Return every ``line`` that matches an earlier line. A line may appear more than once."""
    filtered = stage(
        _filter_prefix_entries(texts, _count_tokens(texts), threshold, bucket_size)
    )
    duplicates, candidate_pairs, skewed_entries = (
        filtered.filter(F.col("role") == role) for role in (_COPY, _PAIR, _CROWDED)
    )
    line_keys = candidate_pairs.select(
        F.explode(F.array("line", "partner")).alias("line")
    ).union(skewed_entries.select("line"))
    lines = stage(_fetch_line_texts(texts, line_keys))
    ordered_pairs = candidate_pairs.select(
        F.greatest("line", "partner").alias("line"),
        F.least("line", "partner").alias("partner"),
    )
    verify = partial(_verify_pairs, lines=lines, threshold=threshold)
    matched = stage(verify(ordered_pairs.union(pair_with_earliest(skewed_entries))))
    block_size = isqrt(_CELL_PAIRS_PER_ENTRY * bucket_size)
    return duplicates.select("line").union(
        match_skewed_tokens(skewed_entries, matched, verify, threshold, block_size)
    )


def _count_tokens(texts: DataFrame) -> np.ndarray:
    """Count tokens per hash bucket. Per-partition counts are merged by shard, so only the totals reach the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNT_BUCKETS, np.int64)
        for batch in split_batches(batches):
            np.add.at(
                counts,
                token_bucket_indices(
                    hash_words(to_lowercase_buffer(batch["text"])[0])[1]
                ),
                1,
            )
        offsets = np.arange(_NUM_COUNT_SHARDS + 1) * (
            counts.nbytes // _NUM_COUNT_SHARDS
        )
        yield pa.record_batch(
            {
                "part": np.arange(_NUM_COUNT_SHARDS),
                "counts": to_binary_array(counts, offsets),
            }
        )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            to_text_buffer(b["counts"])[0]
            .view(np.int64)
            .reshape(len(b), -1)
            .sum(axis=0)
            for b in batches
        )
        yield pa.record_batch({"part": [key[0].as_py()], "counts": [sums.tobytes()]})

    schema = "part bigint, counts binary"
    shard_totals = (
        texts.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy("part")
        .applyInArrow(merge_counts, schema)
    )
    counts = np.zeros(
        (_NUM_COUNT_SHARDS, NUM_COUNT_BUCKETS // _NUM_COUNT_SHARDS), np.int64
    )
    for shard, sums in shard_totals.collect():
        counts[shard] = np.frombuffer(sums, np.int64)
    return counts.ravel()


def _filter_prefix_entries(
    texts: DataFrame, counts: np.ndarray, threshold: Fraction, bucket_size: int
) -> DataFrame:
    """Group prefix entries by token and emit duplicates, candidate pairs and skewed entries, tagged by ``role``."""
    n_buckets = (
        int(counts.sum()) * max(1 - threshold, Fraction(1, 10)) // bucket_size + 1
    )
    broadcast_ranks = texts.sparkSession.sparkContext.broadcast(quantize_counts(counts))
    hot_rank_threshold = quantize_counts(np.median(counts) + bucket_size)

    def is_hot_token(entries: np.ndarray) -> np.ndarray:
        """Flag entries whose token could overflow a bucket. They are salted by line and treated as skewed."""
        return entries["token"].view(np.uint64) >> 56 > hot_rank_threshold

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SHUFFLE_BATCH_BYTES):
            chunks = [
                build_prefix_entries(chunk, broadcast_ranks.value, threshold).view(
                    np.uint8
                )
                for chunk in split_batches([batch])
            ]
            entries = np.concatenate(chunks).view(ENTRY_DTYPE)
            salted_keys = entries["token"] + is_hot_token(entries) * (
                entries["line"]["doc"] + entries["line"]["line_no"]
            )
            buckets = (mix64(salted_keys.view(np.uint64)) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
            packed = to_binary_array(
                entries.take(order),
                np.append(bucket_starts, len(order)) * ENTRY_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[order[bucket_starts]].astype(np.int64),
                    "entries": packed,
                }
            )

    def find_candidates(bucket: pa.Table) -> pa.Table:
        entries = to_text_buffer(bucket["entries"].combine_chunks())[0].view(
            ENTRY_DTYPE
        )
        first_indices = first_duplicate_indices(entries)
        is_hot = is_hot_token(entries)
        is_first = first_indices == np.arange(len(entries))
        # Report each duplicate only under its rarest token, and do not match a repeated input row against itself.
        duplicate_indices = np.flatnonzero(
            ~is_first & (entries["rest"] == entries["size"])
        )
        duplicates = entries.take(
            duplicate_indices[
                entries["line"][duplicate_indices]
                != entries["line"][first_indices[duplicate_indices]]
            ]
        )
        larger, smaller, skewed_entries = generate_candidate_pairs(
            entries.compress(is_first & ~is_hot), threshold
        )
        skewed_entries = np.concatenate(
            [skewed_entries, entries.compress(is_first & is_hot)]
        )
        skewed_columns = {
            name: skewed_entries[name] for name in ("token", "size", "rest")
        }
        skewed_columns |= dict(
            zip(("low", "high"), skewed_entries["parity"].astype(np.int64).T)
        )
        tables = [
            _build_role_table(_COPY, duplicates),
            _build_role_table(_PAIR, larger, partner=_to_line_key_array(smaller)),
            _build_role_table(_CROWDED, skewed_entries, **skewed_columns),
        ]
        return pa.concat_tables(tables, promote_options="default")

    buckets = texts.mapInArrow(bucket_entries, "bucket bigint, entries binary").groupBy(
        "bucket"
    )
    return buckets.applyInArrow(find_candidates, _FILTERED_SCHEMA)


def _build_role_table(role: int, entries: np.ndarray, **columns) -> pa.Table:
    return pa.table(
        {
            "role": np.full(len(entries), role, np.int8),
            "line": _to_line_key_array(entries),
            **columns,
        }
    )


def _to_line_key_array(entries: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(
        [entries["line"][name] for name in LINE_DTYPE.names], LINE_DTYPE.names
    )


def _fetch_line_texts(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the ``text`` of each distinct ``line``, joining each document once however many lines it supplies."""
    line_nos_by_doc = (
        lines.select("line.*")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line_no").alias("line_nos"))
    )

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "line_nos",
            lambda i: F.struct(
                F.struct(*DOC_KEY, i.alias("line_no")).alias("line"),
                all_lines[i].alias("text"),
            ),
        )

    return (
        texts.join(line_nos_by_doc, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select(F.inline(let(F.split("text", "\n"), select_lines)))
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``line`` of each pair whose word sets meet the Jaccard similarity threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_columns = (
                batch[name].cast(pa.binary()).to_numpy(zero_copy_only=False)
                for name in ("text", "earlier")
            )
            is_similar = [are_similar(a, b, threshold) for a, b in zip(*text_columns)]
            yield batch.select(["line"]).filter(pa.array(is_similar, pa.bool_()))

    pairs_with_text = (
        pairs.distinct()
        .join(lines.toDF("partner", "earlier"), "partner")
        .join(lines, "line")
    )
    return pairs_with_text.drop("partner").mapInArrow(
        verify_batches, f"line {_LINE_KEY_TYPE}"
    )
