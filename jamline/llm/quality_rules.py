"""Quality rules whose cutoffs come with a guarantee, with built-in expressions only.

A rule is a score that is high for bad texts. Its cutoff is chosen per stratum on labelled documents, as in
Angelopoulos et al., "Learn then Test". A cutoff is certified if so few good documents exceed it that an exact
binomial test rules out a false-rejection rate above the rule's share of the risk. Stricter cutoffs reject more, so
one rule's tests form a fixed sequence; across rules and strata, the Bonferroni correction applies.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamline.functions.parsing import prevent_inlining
from jamline.llm.corpus import (
    materialize_lookup_table,
    stage,
    unique_column_name,
    join_lookup,
)
from jamline.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    let,
    null_to_empty,
    share,
    shingle_at,
    hash_shingles,
    total,
    extract_words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_NGRAM_SIZE = 5

# Scores are rounded up to a logarithmic grid with this many levels per unit, which bounds the candidate cutoffs.
_SCORE_SCALE = 500


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts that rules are made of, and ``base_failed``. All counts of a null or empty text are 0.

    - ``n_words``, ``word_chars``: the words, and the code points in them;
    - ``n_symbols``, ``n_capitals``: the characters among ``#*$%&|<>``, and the upper-case letters;
    - ``n_lines``, ``n_dup_lines``: the lines with a word, and those of them that equal an earlier line;
    - ``n_repeat_words``: the words in runs of five that the text has twice or more, the first run included;
    - ``base_failed``: whether there are fewer than 10 words, or over 20% of them are such repeats.
    """
    text = null_to_empty(F.col("text"))
    name = unique_column_name(docs)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = F.struct(
        let(extract_words(text), _word_stats).alias("words"),
        let(lines, _line_stats).alias("lines"),
    )
    counts = {
        "n_words": F.col(f"{name}.words.n"),
        "word_chars": F.col(f"{name}.words.characters"),
        "n_symbols": count_characters(text, "[#*$%&|<>]"),
        "n_capitals": count_characters(text, r"\p{Lu}"),
        "n_lines": F.col(f"{name}.lines.n"),
        "n_dup_lines": F.col(f"{name}.lines.repeated"),
        "n_repeat_words": F.col(f"{name}.words.repeated"),
    }
    counts = {count: value.cast("bigint") for count, value in counts.items()}
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    verdict = {"base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive}
    return (
        docs.withColumn(name, prevent_inlining(counted))
        .withColumns(counts | verdict)
        .drop(name)
    )


def default_rules() -> dict[str, Column]:
    """Scores over the columns of :func:`measure_texts`."""
    return {
        "symbols": share(F.col("n_symbols"), F.col("n_words")),
        "capitals": share(F.col("n_capitals"), F.col("word_chars")),
        "duplicate_lines": share(F.col("n_dup_lines"), F.col("n_lines")),
        "word_length": share(F.col("word_chars"), F.col("n_words")),
    }


def calibrate_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, Column],
    *,
    stratum: Column,
    risk: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Choose a ``cutoff`` per ``stratum`` and ``rule`` on the holdout that ``labels`` (``doc_id``, ``label``) marks.

    With probability ``1 - error_rate``, in all strata at once, the rules together reject at most the share ``risk``
    of the good documents (label 1) that pass the base rules. The candidates lie halfway between neighbouring
    scores. Among the certified ones, that with the fewest mistakes on the holdout wins, the most lenient on a tie.
    A rule gets no row if nothing can be certified, as in a stratum with few labels, or if it would do no good.

    Scores must not be negative, and a null score is 0. Null labels and ids are ignored, a repeated row counts
    once, and a null stratum is a stratum. ``n_good``, ``good_rejected`` and ``bad_rejected`` report the evidence.
    """
    if not (0 < risk < 1 and 0 < error_rate < 1 and rules):
        raise ValueError(
            "risk and error_rate must lie between 0 and 1, and there must be a rule"
        )
    known = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("label") == 1).alias("good"))
    )
    scored = measured.filter(~F.col("base_failed")).select(
        "doc_id", stratum.alias("stratum"), _quantize_rule_scores(rules)
    )
    holdout = (
        scored.join(known, "doc_id")
        .distinct()
        .select("stratum", "good", F.inline("scores"))
    )
    tallies = [
        F.count_if("good").alias("good"),
        F.count_if(~F.col("good")).alias("bad"),
    ]
    histogram = stage(holdout.groupBy("stratum", "rule", "score").agg(*tallies))

    family = Window.partitionBy("stratum", "rule")
    downwards = family.orderBy(F.desc("score"))
    above = downwards.rowsBetween(Window.unboundedPreceding, -1)
    candidates = histogram.select(
        "stratum",
        "rule",
        ((F.col("score") + F.lag("score").over(downwards)) / 2).alias("cutoff"),
        F.sum("good").over(family).alias("n_good"),
        F.sum("good").over(above).alias("good_rejected"),
        F.sum("bad").over(above).alias("bad_rejected"),
    )
    families = histogram.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"))
    allowances = compute_binomial_critical_values(
        families, risk / len(rules), error_rate / max(families.count(), 1)
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    useful = candidates.join(allowances, "n_good").filter(
        (F.col("good_rejected") <= F.col("allowed")) & (gain > 0)
    )
    choice = F.max_by(
        F.struct("cutoff", "n_good", "good_rejected", "bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    return (
        useful.groupBy("stratum", "rule")
        .agg(choice.alias("choice"))
        .select("stratum", "rule", "choice.*")
    )


def apply_cutoffs(
    measured: DataFrame,
    cutoffs: DataFrame,
    rules: Mapping[str, Column],
    *,
    stratum: Column,
) -> DataFrame:
    """Add ``failed_rules``, whose score exceeds the stratum's cutoff, and ``kept``: no rule or base rule failed."""
    by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias(
        "cutoffs"
    )

    def failures(match: Column) -> dict[str, Column]:
        failed = F.filter(
            _quantize_rule_scores(rules),
            lambda own: own["score"] > F.try_element_at(match["cutoffs"], own["rule"]),
        )
        return {"failed_rules": failed["rule"]}

    by_stratum = materialize_lookup_table(cutoffs.groupBy("stratum").agg(by_rule))
    judged = join_lookup(measured, by_stratum, {"stratum": stratum}, failures)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def compute_binomial_critical_values(
    samples: DataFrame, rate: float, level: float
) -> DataFrame:
    """Per distinct ``n_good``, the greatest count ``allowed`` with P(Binomial(n_good, rate) <= allowed) <= level.

    The probabilities are summed term by term. Terms over twelve standard deviations from the mean are too small
    for a double to notice and are left out. A sample too small to certify even a count of 0 gets no row.
    """
    n, count = F.col("n_good"), F.col("count")
    reach = 12 * F.sqrt(n * rate) + 40
    counts = F.sequence(
        F.greatest(F.floor(n * rate - reach), F.lit(0)),
        F.least(F.ceil(n * rate + reach), n),
    )
    sample = Window.partitionBy("n_good")
    upwards = sample.orderBy("count")
    log_ratio = F.when(
        count > 0, F.log((n - count + 1) / count * (rate / (1 - rate)))
    ).otherwise(0.0)
    tails = (
        samples.select("n_good")
        .distinct()
        .withColumn("count", F.explode(counts))
        .withColumn("log_mass", F.sum(log_ratio).over(upwards))
        .withColumn("mass", F.exp(F.col("log_mass") - F.max("log_mass").over(sample)))
        .withColumn("tail", F.sum("mass").over(upwards) / F.sum("mass").over(sample))
    )
    return (
        tails.filter(F.col("tail") <= level)
        .groupBy("n_good")
        .agg(F.max("count").alias("allowed"))
    )


def _quantize_rule_scores(rules: Mapping[str, Column]) -> Column:
    """The ``rule`` and the ``score`` on the grid, for every rule."""

    def entry(rule: str, score: Column) -> Column:
        level = F.coalesce(F.ceil(F.log1p(score) * _SCORE_SCALE), F.lit(0))
        return F.struct(
            F.lit(rule).alias("rule"), F.expm1(level / _SCORE_SCALE).alias("score")
        )

    return F.array(*(entry(rule, score) for rule, score in rules.items())).alias(
        "scores"
    )


def _line_stats(lines: Column) -> Column:
    return F.struct(
        F.size(lines).alias("n"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("repeated"),
    )


def _word_stats(words: Column) -> Column:
    def repeated(hashes: Column) -> Column:
        # Hashes find the few runs that may repeat; only those are spelled out and compared.
        suspects = _duplicate_positions(F.transform(hashes, _indexed_value))
        twins = _duplicate_positions(
            F.transform(
                suspects,
                lambda at: _indexed_value(shingle_at(words, at, REPEAT_NGRAM_SIZE), at),
            )
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            let(F.sort_array(twins), _count_covered_words)
        )

    return F.struct(
        F.size(words).alias("n"),
        F.length(F.concat_ws("", words)).alias("characters"),
        let(hash_shingles(words, REPEAT_NGRAM_SIZE), repeated).alias("repeated"),
    )


def _indexed_value(value: Column, at: Column) -> Column:
    return F.struct(value.alias("value"), at.alias("at"))


def _duplicate_positions(entries: Column) -> Column:
    """The ``at`` of every entry whose ``value`` occurs more than once."""

    def pick(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                F.get(ordered, i - 1)["value"], F.get(ordered, i + 1)["value"]
            )

        return F.filter(ordered, has_twin)["at"]

    return let(F.sort_array(entries), pick)


def _count_covered_words(starts: Column) -> Column:
    return total(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(REPEAT_NGRAM_SIZE), start - F.get(starts, i - 1)
            ),
        )
    )
