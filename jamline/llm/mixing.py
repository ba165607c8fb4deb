"""Mix sources to target weights (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir").

Each source first contributes as many full epochs as fit its target. The remainder is sampled without replacement:
every document gets an exponentially distributed key, divided by its quality weight, and documents are selected in
key order until their cumulative size reaches the remainder.

To avoid sorting a whole source in one task, sizes are aggregated over narrow key ranges, the ranges are
prefix-summed, and only the range in which the budget is exhausted is sorted. This yields one cutoff key per source,
against which each document's key is compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamline.llm.corpus import (
    materialize_lookup_table,
    stage,
    unique_column_name,
    join_lookup,
)
from jamline.llm.expressions import let, extract_words

_MIN_QUALITY = 1e-9
_MAX_QUALITY = 1e300
_UNIFORM_BITS = 52


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    budget: int | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    ``weights`` maps each ``source`` to a ``weight``. Null is treated as a regular source, and unlisted sources are
    not sampled. The ``budget``, which defaults to the sum of all sizes, is allocated in proportion to weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed. Documents are never split,
    so a source deviates from its target by at most half a document.

    A document whose ``size`` is null or not positive is never selected. One whose ``quality`` is null, NaN or not
    positive is ranked last. Sampling keys depend only on ``seed``, ``doc_id`` and quality, so reruns are
    deterministic. Duplicate rows each count toward the target and are selected or skipped together.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    draw = F.struct(
        size.alias("size"),
        _log_sampling_key(F.xxhash64(F.lit(seed), "doc_id"), quality).alias("key"),
    )
    draws = stage(docs.select("source", draw.alias("draw")).select("source", "draw.*"))
    targets = materialize_lookup_table(
        _compute_source_targets(draws, weights, budget, max_epochs)
    )
    plans = _join_by_source(
        targets, _compute_sampling_cutoffs(draws, targets), "border"
    )

    def build_output_columns(plan: Column) -> dict[str, Column]:
        def count_copies(doc: Column) -> Column:
            cutoff = plan["border"]
            is_sampled = (doc["key"] < cutoff["key"]) | (
                (doc["key"] == cutoff["key"]) & cutoff["taken"]
            )
            return (
                F.when(doc["size"] == 0, 0)
                .when(is_sampled, plan["epochs"] + 1)
                .otherwise(plan["epochs"])
            )

        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": let(draw, count_copies),
        }

    return join_lookup(
        docs,
        materialize_lookup_table(plans),
        {"source": F.col("source")},
        build_output_columns,
    )


def explode_copies(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of :func:`mix_sources` ``copies`` times and spread the copies across partitions."""
    epoch_col = unique_column_name(mixed)
    exploded = mixed.withColumn(
        epoch_col,
        F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))),
    )
    return exploded.repartition(F.xxhash64(F.lit(seed), "doc_id", epoch_col)).drop(
        epoch_col
    )


def assign_round_robin_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code point order with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(cycle))[source_index % len(cycle)])
    )


def word_count(text: Column) -> Column:
    """Return the number of words, for use as ``size`` in :func:`mix_sources`."""
    return F.size(extract_words(text)).cast("bigint")


def lexical_diversity(text: Column) -> Column:
    """Return Herdan's C, for use as ``quality`` in :func:`mix_sources`.

    The score is near 1 for varied prose of any length and near 0 for highly repetitive text.
    """
    return let(
        extract_words(text),
        lambda w: F.try_divide(
            F.log1p(F.size(F.array_distinct(w))), F.log1p(F.size(w))
        ),
    )


def _log_sampling_key(random_bits: Column, quality: Column) -> Column:
    """Return the log of the exponential key. Its density is at most 1/e for any weights, which avoids skewed ranges."""
    uniform = (
        F.shiftrightunsigned(random_bits, 64 - _UNIFORM_BITS) + 0.5
    ) / 2.0**_UNIFORM_BITS
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return F.log(-F.log(uniform)) - F.log(F.least(weight, F.lit(_MAX_QUALITY)))


def _join_by_source(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
    return join_lookup(
        df,
        lookup,
        {"source": F.col("source")},
        lambda match: {name: match[name] for name in columns},
    )


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget: int | None, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, its full ``epochs`` and remainder (``rest``), and its key range resolution."""
    sources = draws.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sqrt(F.count("*")).alias("resolution")
    )
    sources = _join_by_source(
        sources,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        "weight",
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: sources reach their caps in order of cap / weight. Each row computes the level (size per unit of
    # weight) assuming only the preceding sources are capped. Wrong assumptions underestimate it, so take the maximum.
    fill_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_budget = (
        F.sum("source_size").over(full_window) if budget is None else F.lit(budget)
    )
    used_budget = F.sum(F.when(weight > 0, cap)).over(
        fill_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncapped_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(fill_window) + weight
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            total_budget - F.coalesce(used_budget, F.lit(0.0)), uncapped_weight
        ),
    )
    target = F.least(
        cap, weight * F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .withColumn(
            "epochs",
            F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )


def _compute_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the cutoff (``border``) for each source that has a remainder.

    The struct holds the ``key`` at which the remainder is exhausted and whether that key is included (``taken``).
    """
    binned = _join_by_source(draws, targets, "resolution", "rest")
    binned = binned.withColumn("range", F.floor(F.col("key") * F.col("resolution")))
    last_range = _locate_remainder_cutoff(binned, "range").select(
        "source", F.struct("range", "rest").alias("last")
    )
    in_range = _join_by_source(
        binned, materialize_lookup_table(last_range), "last"
    ).filter(F.col("range") == F.col("last.range"))
    cutoffs = _locate_remainder_cutoff(
        in_range.withColumn("rest", F.col("last.rest")), "key"
    )
    is_included = F.col("rest") >= F.col("size") / 2
    return cutoffs.select(
        "source", F.struct("key", is_included.alias("taken")).alias("border")
    )


def _locate_remainder_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per source, find the ``order_col`` value where cumulative size reaches ``rest``, and the remainder left there."""
    totals = df.groupBy("source", "rest", order_col).agg(F.sum("size").alias("size"))
    remainder = F.col("rest")
    prior_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("size")
    return totals.withColumn("rest", remainder - prior_size).filter(
        (remainder > 0) & (remainder <= F.col("size"))
    )
