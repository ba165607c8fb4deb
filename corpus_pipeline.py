"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one. All stages except the last preserve the input schema.
See each stage's operator for how it handles null, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamline.llm.corpus import load_table, stage, limit_arrow_batch_size
from jamline.llm.decontamination import drop_contaminated_documents
from jamline.llm.mixing import (
    assign_round_robin_weights,
    lexical_diversity,
    mix_sources,
    explode_copies,
    word_count,
)
from jamline.llm.near_duplicates import drop_near_duplicates
from jamline.llm.packing import pack_documents
from jamline.llm.queries import MIN_QUALITY_SCORE, load_quality_labels, quality_score
from jamline.llm.tokens import Vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no labels, all documents are kept."""
    limit_arrow_batch_size(spark)
    return docs.filter(
        quality_score(docs, load_quality_labels(spark, sf_dir)) >= MIN_QUALITY_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts with no words are not clustered and are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated_documents(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with round-robin weights of 1, 2 and 3.

    A document appears at most three times. Documents with no words are dropped.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("row"))
    text = F.col("row.text")
    mixed_df = mix_sources(
        nested_df,
        assign_round_robin_weights(docs),
        size=word_count(text),
        quality=lexical_diversity(text),
    )
    return explode_copies(mixed_df).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into fixed-length sequences."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result as Parquet, and return the packed rows."""
    docs = load_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
