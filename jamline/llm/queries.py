"""Queries that run each operator on the full corpus in a data directory with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.llm.classifier import train_classifier
from jamline.llm.corpus import load_table, stage
from jamline.llm.decontamination import flag_leaks
from jamline.llm.expressions import null_to_empty
from jamline.llm.line_dedup import remove_similar_lines
from jamline.llm.minhash import MinHashSettings
from jamline.llm.mixing import (
    assign_round_robin_weights,
    lexical_diversity,
    mix_sources,
    word_count,
)
from jamline.llm.near_duplicates import find_near_duplicate_components
from jamline.llm.packing import write_packed
from jamline.llm.pseudonyms import pseudonymize
from jamline.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    default_rules,
    compute_text_metrics,
)
from jamline.llm.repeats import remove_duplicate_substrings
from jamline.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from jamline.llm.tokens import Vocabulary
from jamline.sources.scratch import resolve_output_path

MIN_QUALITY_SCORE = 0.3

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.jamline.pseudonyms.secret"
_DEMO_KEY = "a public key for demonstrations"

_log = logging.getLogger(__name__)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels as ``doc_id`` and ``label``, where 1 marks a good document."""
    return load_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a classifier on the non-holdout labels and return the predicted probability that ``text`` is good."""
    return train_classifier(docs, labels.filter(~is_held_out())).probability(
        F.col("text")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and flag the holdout rows for model evaluation."""
    docs = load_table(spark, data_dir, "documents")
    score = quality_score(docs, load_quality_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def pack_token_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_path: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the corpus as rows of 2,048 token ids and return the written table."""
    docs = load_table(spark, data_dir, "documents")
    return write_packed(
        docs,
        Vocabulary.load(vocabulary_path),
        resolve_output_path(spark, target, "packed"),
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items each one contains."""
    flagged = flag_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "similarity")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key from the ``PSEUDONYM_KEY_CONF`` session config."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _DEMO_KEY)
    if key == _DEMO_KEY:
        _log.warning(
            "%s is not set; anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    pseudonymized = pseudonymize(load_table(spark, data_dir, "documents"), key.encode())
    return pseudonymized.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and return removal statistics per document."""
    n_bytes = F.octet_length(null_to_empty(F.col("text"))).cast("bigint")
    return remove_duplicate_substrings(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with round-robin source weights of 1, 2 and 3; ``taken`` is a word count."""
    text = F.col("text")
    metric_cols = [
        word_count(text).alias("size"),
        lexical_diversity(text).alias("quality"),
    ]
    metrics_df = stage(
        load_table(spark, data_dir, "documents").select(
            "doc_id", "source", *metric_cols
        )
    )
    mixed = mix_sources(
        metrics_df,
        assign_round_robin_weights(metrics_df),
        size=F.col("size"),
        quality=F.col("quality"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language cutoffs calibrated on the labels."""
    metrics_df = stage(
        compute_text_metrics(load_table(spark, data_dir, "documents")).drop("text")
    )
    rules, stratum = default_rules(), F.col("lang")
    cutoffs = calibrate_cutoffs(
        metrics_df, load_quality_labels(spark, data_dir), rules, stratum=stratum
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = apply_cutoffs(metrics_df, cutoffs, rules, stratum=stratum)
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, KNOWN_SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicate lines, i.e. those that share 80% of their words with an earlier line."""
    cleaned = remove_similar_lines(load_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed"), "removed_lines"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and keep the first in each cluster."""
    return find_near_duplicate_components(
        load_table(spark, data_dir, "documents"), MinHashSettings(similarity=0.85)
    )
