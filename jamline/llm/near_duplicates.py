"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk, "E2LSH").

Each text gets ``m`` half-keys of a few minhashes each, and every pair of half-keys forms the key of one LSH table.
This yields ``m (m - 1) / 2`` tables, while the number of minhashes grows only with the square root of the table
count. Texts that share a table key form a bucket, and candidate pairs are verified on their full shingle sets.

Buckets are never expanded into all pairs. Texts with identical shingle sets are represented by the earliest one.
Each bucket member is compared with the bucket's first member, which connects typical clusters of any size. The
remaining edges run between different components. They are searched for in blocks of bounded size, and across all
buckets with the same first half-key at once, since those buckets share most of their members.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.llm.arrays import split_batches
from jamline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    MISSING_ID,
    document_key_columns,
    select_keyed_texts,
    stage,
)
from jamline.llm.expressions import hash_shingles, extract_words
from jamline.llm.minhash import (
    SKETCH_SCHEMA,
    MinHashSettings,
    are_similar,
    symmetric_difference_lower_bounds,
    sketch_texts,
)
from jamline.operators.components import find_connected_components

_NODE_TYPE = f"struct<{DOC_KEY_SCHEMA}>"
_SKETCH_BATCH_BYTES = 1 << 20
_INITIAL_CANDIDATES = 4
_CANDIDATE_GROWTH_FACTOR = 8

# Beyond this many blocks, counting the shingles of a bucket's members is cheaper than comparing the blocks.
_SKEWED_BUCKET_BLOCKS = 2


def find_near_duplicate_components(
    docs: DataFrame,
    resemblance: MinHashSettings = MinHashSettings(),
    *,
    block_size: int = 512,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept``.

    ``kept`` marks the earliest document in each component. Matching ignores ASCII case. A text that is null or has
    no words matches nothing. Null ids and duplicate rows are handled as described in the package documentation;
    other columns are ignored. ``block_size`` bounds how many bucket members one task compares and does not affect
    the result.
    """
    return _assign_component_roots(docs, resemblance, block_size).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("root.doc") != MISSING_ID, F.col("root.doc"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (F.col("own") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: MinHashSettings = MinHashSettings(),
    *,
    block_size: int = 512,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_components`, with all columns. Duplicate rows appear once."""
    duplicates = stage(
        _assign_component_roots(docs, resemblance, block_size)
        .filter(F.col("own") != F.col("root"))
        .select("own")
    )
    rows = docs.select(
        F.struct(*document_key_columns()).alias("own"), F.struct("*").alias("row")
    )
    return (
        rows.join(duplicates, "own", "left_anti")
        .dropDuplicates(["own"])
        .select("row.*")
    )


def _assign_component_roots(
    docs: DataFrame, resemblance: MinHashSettings, block_size: int
) -> DataFrame:
    """Return every row with its document key (``own``) and the key of its component's ``root``."""
    sketches = stage(_compute_sketches(docs, resemblance))
    digest_groups = sketches.groupBy("digest").agg(
        F.min("own").alias("first"), F.count("digest").alias("n_rows")
    )
    representatives = stage(digest_groups.filter(F.col("n_rows") > 1))
    duplicates = stage(
        sketches.join(representatives, "digest")
        .filter(F.col("own") != F.col("first"))
        .select("own", "first")
    )
    nodes = sketches.join(duplicates, "own", "left_anti").withColumnRenamed(
        "own", "node"
    )

    members = stage(_assign_lsh_buckets(nodes))
    texts = select_keyed_texts(docs).select(
        F.struct(*DOC_KEY).alias("node"), F.col("text").cast("binary")
    )
    bucketed_nodes = nodes.select("node", "n_shingles", "parity").join(
        members.select("node").distinct(), "node"
    )
    candidate_docs = stage(
        texts.join(bucketed_nodes.dropDuplicates(["node"]), "node").dropDuplicates(
            ["node"]
        )
    )
    roots = _build_connected_components(
        members, candidate_docs, resemblance, block_size
    )
    rows = sketches.join(duplicates, "own", "left").withColumn(
        "node", F.coalesce("first", "own")
    )
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _compute_sketches(docs: DataFrame, resemblance: MinHashSettings) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SKETCH_BATCH_BYTES):
            key_columns = {name: batch[name] for name in ("doc_id", *DOC_KEY)}
            yield pa.record_batch(
                key_columns | sketch_texts(batch["text"], resemblance)
            )

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), *document_key_columns(), "text"
    )
    sketches = keyed_docs.mapInArrow(
        sketch_partition, f"doc_id bigint, {DOC_KEY_SCHEMA}, {SKETCH_SCHEMA}"
    )
    return sketches.withColumn("own", F.struct(*DOC_KEY)).drop(*DOC_KEY)


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every non-singleton bucket, with its size, ``first`` member and ``left`` half-key."""
    # A half-key unique to one text cannot be part of a shared table key, so most texts skip half-key pairing.
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_halves = half_keys.join(
        stage(half_keys.groupBy("half").count().filter(F.col("count") > 1)),
        "half",
        "left_semi",
    )
    halves_by_node = stage(
        shared_halves.groupBy("node").agg(
            F.sort_array(F.collect_set("half")).alias("halves")
        )
    )
    bucket_keys = (
        halves_by_node.select("*", F.posexplode("halves").alias("i", "left"))
        .select(
            "node",
            "left",
            F.explode(F.slice("halves", F.col("i") + 2, F.size("halves"))).alias(
                "right"
            ),
        )
        .select("node", "left", F.xxhash64("left", "right").alias("bucket"))
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.min("node").alias("first")
    )
    return bucket_keys.join(stage(buckets.filter(F.col("n_members") > 1)), "bucket")


def _build_connected_components(
    members: DataFrame,
    candidate_docs: DataFrame,
    resemblance: MinHashSettings,
    block_size: int,
) -> DataFrame:
    """Return each connected ``node`` with its ``root``. The result equals that of comparing all pairs per bucket."""
    star_edges = members.select(
        F.col("node").alias("a"), F.col("first").alias("b")
    ).filter(F.col("a") != F.col("b"))
    roots = find_connected_components(
        _verify_pairs(star_edges.distinct(), candidate_docs, resemblance)
    )
    pending = stage(
        members.filter(F.col("n_members") > 2)
        .select(F.col("left").alias("bucket"), "node")
        .distinct()
    )
    pending = _prune_skewed_buckets(
        pending, candidate_docs, resemblance, _SKEWED_BUCKET_BLOCKS * block_size
    )
    n_proposals = _INITIAL_CANDIDATES
    while True:
        blocks = _block_pairs(pending, roots, block_size).join(
            candidate_docs.drop("text"), "node"
        )
        candidate_pairs = stage(_closest_strangers(blocks, resemblance, n_proposals))
        if candidate_pairs.isEmpty():
            return roots
        pairs = candidate_pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
        if not (
            edges := stage(_verify_pairs(pairs, candidate_docs, resemblance))
        ).isEmpty():
            roots = find_connected_components(edges.union(roots))
        if (
            pending_buckets := candidate_pairs.filter("has_more").select("bucket")
        ).isEmpty():
            return roots
        pending = pending.join(pending_buckets, "bucket", "left_semi")
        n_proposals = n_proposals * _CANDIDATE_GROWTH_FACTOR


def _verify_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, resemblance: MinHashSettings
) -> DataFrame:
    """Return the pairs ``a``, ``b`` that meet the threshold. Texts are joined only to pairs passing the size filter."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in ("b", "a"):
            df = df.join(
                candidate_docs.select(
                    F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")
                ),
                side,
            )
        return df

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_similar = [
                are_similar(a.as_py(), b.as_py(), resemblance)
                for a, b in zip(batch["text_a"], batch["text_b"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    size_cols = ("n_shingles_a", "n_shingles_b")
    threshold = resemblance.threshold
    size_filter = (
        F.least(*size_cols) * threshold.denominator
        >= F.greatest(*size_cols) * threshold.numerator
    )
    with_texts = join_both_sides(
        join_both_sides(pairs.select("a", "b"), "n_shingles")
        .filter(size_filter)
        .drop(*size_cols),
        "text",
    )
    return with_texts.mapInArrow(verify_partition, f"a {_NODE_TYPE}, b {_NODE_TYPE}")


def _prune_skewed_buckets(
    members: DataFrame,
    candidate_docs: DataFrame,
    resemblance: MinHashSettings,
    skew_threshold: int,
) -> DataFrame:
    """Prune buckets with more than ``skew_threshold`` members, which boilerplate shared by many texts can produce.

    A text with too many unique shingles cannot match any other text in the skewed buckets and is dropped from them.
    With somewhat fewer, it can match only a smaller text. It is then flagged ``aloof``; two such texts never match.
    """
    skewed_buckets = stage(
        members.groupBy("bucket")
        .count()
        .filter(F.col("count") > skew_threshold)
        .select("bucket")
    )
    if skewed_buckets.isEmpty():
        return members.withColumn("aloof", F.lit(False))
    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    words = extract_words(
        F.translate(
            F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
        )
    )
    shingle = F.explode(
        F.array_distinct(hash_shingles(words, resemblance.shingle_words))
    ).alias("shingle")
    shingles = candidate_docs.join(
        skewed_members.select("node").distinct(), "node"
    ).select("node.*", "n_shingles", shingle)
    doc_aggs = [F.max(name).alias(name) for name in (*DOC_KEY, "n_shingles")]
    unique_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_holders"), *doc_aggs)
        .filter(F.col("n_holders") == 1)
    )
    numerator, denominator = resemblance.threshold.as_integer_ratio()
    n_shared = F.col("n_shingles") - F.col("count")
    is_low_overlap = (
        n_shared * (numerator + denominator) < 2 * F.col("n_shingles") * numerator
    )
    is_unmatchable = (n_shared * denominator < F.col("n_shingles") * numerator).alias(
        "loner"
    )
    low_overlap_nodes = (
        unique_shingles.groupBy(*DOC_KEY, "n_shingles")
        .count()
        .filter(is_low_overlap)
        .select(F.struct(*DOC_KEY).alias("node"), is_unmatchable)
    )
    flagged_members = skewed_members.join(low_overlap_nodes, "node", "left").withColumn(
        "aloof", F.col("loner").isNotNull()
    )
    unskewed_members = members.join(skewed_buckets, "bucket", "left_anti").withColumn(
        "aloof", F.lit(False)
    )
    return stage(
        unskewed_members.unionByName(
            flagged_members.filter("loner IS NOT TRUE").drop("loner")
        )
    )


def _block_pairs(members: DataFrame, roots: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition buckets that span several components into blocks, and count each block's ``partners``.

    No new edge can lie within a component or between two ``aloof`` members. The largest of these groups is the
    bucket's main group; its blocks are numbered last and are not compared with each other.
    """
    component = F.xxhash64(F.coalesce("root", "node")).alias("component")
    labelled = members.join(roots, "node", "left").select(
        "bucket", "node", "aloof", component
    )
    component_counts = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("count"), F.count_if("aloof").alias("n")
    )
    totals = [F.sum("count").alias("n_members"), F.sum("n").alias("n_aloof")]
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("largest"), *totals
    )

    def count_blocks(n_members: Column) -> Column:
        return F.ceil(n_members / block_size).cast("int")

    main_size = F.greatest("largest.count", "n_aloof")
    node_hash = F.hash("node")
    n_main = count_blocks(main_size)
    n_other = count_blocks(F.col("n_members") - main_size)
    in_largest = F.col("component") == F.col("largest.component")
    is_main = F.when(
        F.col("n_aloof") > F.col("largest.count"), F.col("aloof")
    ).otherwise(in_largest)
    return labelled.join(stage(bucket_stats.filter(n_other > 0)), "bucket").select(
        "bucket",
        "node",
        "component",
        F.when(is_main, n_other + F.pmod(node_hash, n_main))
        .otherwise(F.pmod(node_hash, n_other))
        .alias("block"),
        F.when(is_main, n_other).otherwise(n_other + n_main).alias("partners"),
    )


def _closest_strangers(
    blocks: DataFrame, resemblance: MinHashSettings, n_proposals: int
) -> DataFrame:
    """Pair each member with its nearest neighbors from other components that pass the parity bitmap filter.

    Each member gets at most ``n_proposals`` per block pair. ``has_more`` marks that candidates remain for a later call.
    """
    numerator, denominator = resemblance.threshold.as_integer_ratio()

    def generate_candidates(group: pa.Table) -> pa.Table:
        block_ids, sizes, components = (
            group[name].to_numpy() for name in ("block", "n_shingles", "component")
        )
        left, right = (
            np.flatnonzero(block_ids == group[side][0].as_py())
            for side in ("low", "high")
        )
        bitmaps = group["parity"].to_pylist()
        lower_bounds = symmetric_difference_lower_bounds(
            [bitmaps[i] for i in left], [bitmaps[i] for i in right]
        )
        lower_bounds = np.maximum(
            lower_bounds, np.abs(sizes[left, None] - sizes[right])
        )
        slack = (denominator - numerator) * (sizes[left, None] + sizes[right]) - (
            denominator + numerator
        ) * lower_bounds
        slack[components[left, None] == components[right]] = -1
        nearest = np.argsort(-slack, axis=1)[:, :n_proposals]
        rows, ranks = np.nonzero(np.take_along_axis(slack, nearest, axis=1) >= 0)
        has_more = (slack >= 0).sum(axis=1) > n_proposals
        a = group["node"].take(left[rows])
        b = group["node"].take(right[nearest[rows, ranks]])
        return pa.table(
            {
                "bucket": group["bucket"].take(rows),
                "a": a,
                "b": b,
                "has_more": has_more[rows],
            }
        )

    replicated = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    replicated = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    schema = f"bucket bigint, a {_NODE_TYPE}, b {_NODE_TYPE}, has_more boolean"
    return replicated.groupBy("bucket", "low", "high").applyInArrow(
        generate_candidates, schema
    )
