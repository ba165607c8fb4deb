import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from jamline.llm.quality_rules import (
    apply_cutoffs,
    compute_binomial_critical_values,
    calibrate_cutoffs,
    default_rules,
    compute_text_metrics,
)
from jamline.llm.queries import apply_quality_rules
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_df,
    generate_text,
    read_texts,
    with_conflicting_columns,
    words,
    write_corpus,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_and_too_few_labels_yield_no_cutoffs(
    spark, corpus_dir
):
    expected = [
        (doc_id, *(counts := reference_counts(text)), not counts[-1], [])
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_same_rows(apply_quality_rules(spark, corpus_dir), expected)


def test_metrics_handle_overlapping_ngrams_repetition_threshold_and_edge_case_rows(
    spark,
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b\n", "#\t"], k=rng.randrange(40)))
        for _ in range(100)
    ]
    texts += [f"a b c d e {' '.join(map(str, range(n)))} a b c d e" for n in (39, 40)]
    assert [reference_counts(text)[-1] for text in texts[-2:]] == [True, False]
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    metrics_df = compute_text_metrics(
        with_conflicting_columns(make_df(spark, rows))
    ).select("doc_id", *COUNT_COLUMNS, "words")
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_counts(text), "extra") for doc_id, text in rows],
    )


def test_critical_values_match_exact_binomial_distribution(spark):
    def exact_critical_value(n):
        cdf, count = Fraction(0), -1
        while cdf <= Fraction(1, 100):
            count += 1
            cdf += Fraction(math.comb(n, count) * 19 ** (n - count), 20**n)
        return count - 1

    sizes = [0, 1, 89, 90, 500, 6000]
    sample_sizes_df = spark.createDataFrame([(n,) for n in sizes * 2], "n_good bigint")
    assert_same_rows(
        compute_binomial_critical_values(sample_sizes_df, 0.05, 0.01),
        [(n, exact_critical_value(n)) for n in sizes if n >= 90],
    )


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Good scores are uniform on [0, stratum]. Bad scores overlap them, which biases calibration toward a stricter cutoff.
    rng = np.random.default_rng(5)
    strata = np.repeat(np.arange(1, 31), 1600)
    is_good = np.arange(len(strata)) % 2
    scores = strata * np.where(
        is_good, rng.uniform(0, 1, len(is_good)), rng.uniform(0.7, 1.1, len(is_good))
    )
    holdout_pdf = pd.DataFrame(
        {
            "doc_id": range(len(is_good)),
            "group": strata,
            "x": scores,
            "label": is_good,
            "base_failed": False,
        }
    )
    holdout_df = spark.createDataFrame(holdout_pdf)
    cutoffs = calibrate_cutoffs(
        holdout_df, holdout_df, {"x": F.col("x")}, stratum=F.col("group"), risk=0.1
    ).collect()
    false_rejection_rates = [1 - row.cutoff / row.stratum for row in cutoffs]
    assert (
        len(false_rejection_rates) == 30
        and 0.03 < min(false_rejection_rates)
        and max(false_rejection_rates) <= 0.1
    )


def test_low_quality_docs_fail_rules_only_in_strata_with_enough_labels(spark, tmp_path):
    transforms = [str.lower] * 8 + [str.upper, lambda text: text.replace(" ", " | ")]
    languages = [None] * 800 + ["rare"] * 20
    rows = [
        (doc_id, transforms[doc_id % 10](generate_text(doc_id, 15)), lang)
        for doc_id, lang in enumerate(languages)
    ]
    labels = [(doc_id, int(doc_id % 10 < 8)) for doc_id in range(100, len(rows))]
    result_df = apply_quality_rules(
        spark, write_corpus(tmp_path, documents=rows, labels=labels + labels[:50])
    )
    failures = [
        {8: ["capitals"], 9: ["symbols"]}.get(n % 10, []) if lang is None else []
        for n, _, lang in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "kept", "failed_rules"),
        [(n, not f, f) for n, f in enumerate(failures)],
    )


def test_cutoffs_apply_to_rows_with_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [
                (1, generate_text(1, 20), "en"),
                (None, generate_text(1, 20).upper(), "en"),
                (2, None, "en"),
            ],
        )
    )
    cutoffs_df = spark.createDataFrame(
        [("en", "capitals", 0.5)], "stratum string, rule string, cutoff double"
    )
    result_df = apply_cutoffs(
        compute_text_metrics(docs_df),
        cutoffs_df,
        default_rules(),
        stratum=F.col("lang"),
    )
    expected = [(1, True, "extra"), (None, False, "extra"), (2, False, "extra")]
    assert_same_rows(result_df.select("doc_id", "kept", "stratum"), expected)
