import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jamline.llm.classifier import (
    ClassifierSettings,
    extract_hashed_features,
    train_classifier,
)
from jamline.llm.queries import score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

SMALL_SETTINGS = ClassifierSettings(hash_bits=14, n_updates=1500)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_high_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    true_labels = {
        doc_id: quality for doc_id, quality, _ in read_rows(data_dir, "labels")
    }
    scored = score_quality(spark, data_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_are_independent_of_held_out_labels_and_other_columns(
    spark, corpus_dir, tmp_path
):
    labels = [
        (doc_id, 0 if is_held_out(doc_id) else quality)
        for doc_id, quality, _ in read_rows(corpus_dir, "labels")
    ]
    modified_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in reversed(read_rows(corpus_dir))],
        labels=labels,
    )
    scored = sorted(score_quality(spark, corpus_dir).collect())
    assert sorted(score_quality(spark, modified_dir).collect()) == scored
    assert all(0 <= row.score <= 1 for row in scored)


def test_extracts_words_bigrams_and_character_ngrams_independently_per_text():
    def extract_features(texts):
        return [
            np.concatenate(parts)
            for parts in zip(*extract_hashed_features(pa.array(texts), SMALL_SETTINGS))
        ]

    texts = ["ab  c", "", *filter(None, EDGE_CASE_TEXTS)]
    text_indices, buckets = extract_features(texts)
    for i, text in enumerate(texts):
        assert sorted(buckets[text_indices == i]) == sorted(extract_features([text])[1])
    ngrams = [" a", "ab", "b ", " ab", "ab ", " ab ", " c", "c ", " c "]
    assert np.bincount(text_indices)[:2].tolist() == [
        len(["end", "ab", "c", "ab c", *ngrams]),
        1,
    ]


def test_learns_three_classes_from_edge_case_rows_and_does_not_truncate_long_text(
    spark,
):
    styles = [str.lower, str.upper, lambda text: text.replace(" ", " ### ")]
    rows = [(i, styles[i % 3](generate_text(i, 20))) for i in range(90)]
    labels = [(i, i % 3) for i in range(60)] + [(0, 0), (None, 1), (70, None), (71, 7)]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *rows,
                rows[0],
                (None, None),
                (92, generate_text(0, 2000) + " ###" * 50_000),
            ],
        )
    )
    model = train_classifier(
        docs,
        make_labels_df(spark, labels),
        ClassifierSettings(3, hash_bits=14, n_updates=3000),
    )
    probabilities = docs.select(
        "doc_id", *(model.probability(F.col("text"), label) for label in range(3))
    ).collect()
    assert all(sum(row[1:]) == pytest.approx(1) for row in probabilities)
    assert all(
        np.argmax(row[1:]) == row.doc_id % 3
        for row in probabilities
        if row.doc_id is not None
    )


def test_predicts_uniform_probability_without_labels(spark):
    docs = make_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = train_classifier(docs, make_labels_df(spark, []), SMALL_SETTINGS)
    assert {
        score for (score,) in docs.select(model.probability(F.col("text"))).collect()
    } == {0.5}


@pytest.mark.parametrize("bound", [{"max_examples": 2}, {"max_example_bytes": 7}])
def test_training_sample_respects_size_limits(spark, bound):
    docs = make_df(spark, [(i, chr(0x4E00 + i)) for i in range(50)])
    settings = ClassifierSettings(n_updates=100, **bound)
    model = train_classifier(
        docs, make_labels_df(spark, [(i, i % 2) for i in range(50)]), settings
    )
    features_per_text = len(["x", " x", "x ", " x "])
    assert model.embeddings.any(axis=1).sum() == 1 + 2 * features_per_text
