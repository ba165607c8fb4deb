"""A text classifier on learned subword embeddings (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Words, word bigrams and character n-grams are hashed to rows of an embedding table. Each text is represented by the
mean of its feature embeddings, which a softmax layer maps to class probabilities. Both layers are trained with
stochastic gradient descent (SGD) on a bounded sample. Scoring takes one pass over the corpus and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jamline.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    hash_words,
    is_whitespace,
    to_lowercase_buffer,
    mix64,
    slice_texts,
)
from jamline.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    document_key_columns,
    select_keyed_texts,
)
from jamline.llm.expressions import null_to_empty

_CHARACTERS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class ClassifierSettings:
    """Model hyperparameters and training limits.

    Attributes:
        n_classes: Number of classes. Labels range from 0 to ``n_classes - 1``.
        hash_bits: The embedding table has ``2**hash_bits`` rows.
        dimensions: Embedding dimension.
        max_ngram: Maximum character n-gram length, including word boundaries. The minimum is 2.
        max_examples: Maximum number of labelled documents to train on.
        max_example_bytes: Maximum total size of the training text. Documents that do not fit are skipped rather
            than truncated.
        n_updates: Target number of SGD steps, rounded up to a whole number of epochs.
        learning_rate: Initial learning rate, which decays linearly to 0.
    """

    n_classes: int = 2
    hash_bits: int = 19
    dimensions: int = 8
    max_ngram: int = 4
    max_examples: int = 8_000
    max_example_bytes: int = 32 << 20
    n_updates: int = 24_000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: one embedding per hash bucket, and the weights of the softmax layer."""

    settings: ClassifierSettings
    embeddings: np.ndarray
    output: np.ndarray

    def probability(self, text: Column, label: int = 1) -> Column:
        """Return the predicted probability of ``label`` for the full text. Null is scored as an empty string."""
        # Mean pooling commutes with the linear output layer, so tasks only need the per-bucket logits.
        settings = self.settings
        bucket_logits = np.ascontiguousarray((self.embeddings @ self.output).T)

        @F.arrow_udf("double")
        def class_probability(texts: pa.Array) -> pa.Array:
            logit_sums = np.zeros((settings.n_classes, len(texts)))
            feature_counts = np.zeros(len(texts))
            for chunk in slice_texts(texts):
                n_texts = chunk.stop - chunk.start
                for text_indices, buckets in extract_hashed_features(
                    texts[chunk], settings
                ):
                    logit_sums[:, chunk] += [
                        np.bincount(text_indices, logits[buckets], n_texts)
                        for logits in bucket_logits
                    ]
                    feature_counts[chunk] += np.bincount(
                        text_indices, minlength=n_texts
                    )
            return pa.array(_softmax(logit_sums / feature_counts)[label])

        return class_probability(_sanitize_utf8(text))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> SubwordClassifier:
    """Train a model on a reproducible random sample of the documents listed in ``labels`` (``doc_id``, ``label``).

    Null ids and out-of-range labels are ignored, and duplicate rows count once. If no documents are labelled, the
    model predicts a uniform distribution for every text.
    """
    sample = _sample_labelled_documents(docs, labels, settings)
    bags = _build_feature_bags([row.text for row in sample], settings)
    return _run_gradient_descent(bags, [row.label for row in sample], settings)


def extract_hashed_features(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the features of all texts in chunks, as parallel arrays of text indices and embedding row indices."""
    for text_indices, hashes in chain(
        _extract_word_features(texts),
        _extract_character_features(texts, settings.max_ngram),
    ):
        yield text_indices, (hashes >> (64 - settings.hash_bits)).view(np.int64)


def _extract_word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    # An end-of-text token gives empty texts a feature, and its weight in the mean encodes the text length.
    yield np.arange(len(texts)), np.full(len(texts), GOLDEN_GAMMA)
    data, offsets = to_lowercase_buffer(texts)
    word_starts, word_hashes = hash_words(data)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, offsets))
    )
    yield text_indices, word_hashes
    # Hashing the difference maps all repeated-word bigrams to one bucket, so repetition is detected in unseen words too.
    is_same_text = text_indices[1:] == text_indices[:-1]
    yield text_indices[1:][is_same_text], mix64(np.diff(word_hashes))[is_same_text]


def _extract_character_features(
    texts: pa.Array, max_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    padded = [f" {text} " for text in texts.to_pylist()]
    joined = "".join(padded)
    offsets = counts_to_offsets([len(text) for text in padded])
    for begin in range(0, len(joined), _CHARACTERS_PER_CHUNK):
        end = begin + _CHARACTERS_PER_CHUNK
        text_indices = np.repeat(
            np.arange(len(padded)), np.diff(offsets.clip(begin, end))
        )
        code_points = np.frombuffer(
            joined[begin : end + max_ngram].encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        in_word = ~is_whitespace(code_points)
        code_points[~in_word] = ord(" ")
        hashes = mix64(code_points)
        is_valid_start = in_word[:-1] | in_word[1:]
        is_valid_start[_CHARACTERS_PER_CHUNK:] = False
        for n in range(2, max_ngram + 1):
            hashes = (hashes[:-1] ^ code_points[n - 1 :]) * GOLDEN_GAMMA
            starts = np.flatnonzero(is_valid_start)
            yield text_indices[starts], hashes[starts]
            is_valid_start = is_valid_start[:-1] & in_word[n - 1 : -1]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> list[Row]:
    """Collect a training sample, selecting on keys and sizes first so that only sampled texts leave the executors."""
    label = F.col("label").cast("int")
    valid_labels = labels.filter(label.between(0, settings.n_classes - 1)).select(
        "doc_id", label
    )
    doc_sizes = docs.select(
        "doc_id",
        *document_key_columns(),
        F.octet_length(null_to_empty(F.col("text"))).alias("n_bytes"),
    )
    sort_keys = [F.xxhash64(F.lit(settings.seed), *DOC_KEY), *DOC_KEY, "label"]
    candidates = (
        doc_sizes.join(valid_labels, "doc_id")
        .distinct()
        .orderBy(*sort_keys)
        .limit(settings.max_examples)
        .collect()
    )
    selected_rows = []
    remaining_bytes = settings.max_example_bytes
    for row in candidates:
        if row.n_bytes <= remaining_bytes:
            selected_rows.append(row)
            remaining_bytes -= row.n_bytes
    columns = {
        name: [row[name] for row in selected_rows] for name in (*DOC_KEY, "label")
    }
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table(columns), f"{DOC_KEY_SCHEMA}, label int"
    )
    sample = (
        select_keyed_texts(docs)
        .join(F.broadcast(sample_keys), DOC_KEY)
        .withColumn("text", _sanitize_utf8(F.col("text")))
        .distinct()
    )
    return sorted(sample.collect())


def _build_feature_bags(
    texts: list[str], settings: ClassifierSettings
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct buckets and their counts, stored in the smallest dtype that fits."""
    # A single buffer is released to the OS after training, whereas the process would retain thousands of small arrays.
    max_features = sum((settings.max_ngram + 1) * (len(text) + 1) for text in texts)
    buffer, offset = np.empty(8 * max_features, np.uint8), 0

    def copy_to_buffer(values: np.ndarray) -> np.ndarray:
        nonlocal offset
        view = np.ndarray(len(values), np.min_scalar_type(values.max()), buffer, offset)
        view[:] = values
        offset += view.nbytes
        return view

    bags = []
    for text in texts:
        chunks = [
            buckets.astype(np.int32)
            for _, buckets in extract_hashed_features(pa.array([text]), settings)
        ]
        bags.append(
            tuple(
                map(
                    copy_to_buffer,
                    np.unique(np.concatenate(chunks), return_counts=True),
                )
            )
        )
    return bags


def _run_gradient_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    settings: ClassifierSettings,
) -> SubwordClassifier:
    rng = np.random.default_rng(settings.seed)
    # Initialise embeddings to zero so that features unseen in training do not bias predictions towards any class.
    embeddings = np.zeros((1 << settings.hash_bits, settings.dimensions), np.float32)
    output_weights = rng.standard_normal(
        (settings.dimensions, settings.n_classes), np.float32
    )
    n_epochs = -(-settings.n_updates // len(examples)) if examples else 0
    order = [index for _ in range(n_epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, counts = examples[index]
        feature_weights = counts.astype(np.float32) / np.float32(counts.sum())
        feature_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = feature_weights @ feature_embeddings
        error = _softmax(mean_embedding @ output_weights)
        error[labels[index]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        embeddings[buckets] = feature_embeddings - np.outer(
            feature_weights, output_weights @ error
        )
        output_weights -= np.outer(mean_embedding, error)
    return SubwordClassifier(settings, embeddings, output_weights)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(null_to_empty(text))
