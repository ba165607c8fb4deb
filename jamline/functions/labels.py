"""Jam classification rule and training set class labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels as written to training sets.
JAM_LABEL = 0
FREE_LABEL = 1

DEFAULT_JAM_FACTOR = 0.5


def threshold(top_speed: Column, jam_factor: float | Column) -> Column:
    """Return the speed below which traffic counts as a jam.

    The product is computed in double precision: 100 * 0.55 is slightly above 55, so 55 km/h is a jam in that case.
    """
    return top_speed * jam_factor


def is_jam(speed: Column, top_speed: Column, jam_factor: float | Column) -> Column:
    """Return whether a speed is below the jam threshold.

    A speed of zero means that no vehicle passed and is not a jam. Neither is a NaN speed or top speed; Spark
    orders NaN above every number, so a NaN top speed must be excluded explicitly.
    """
    return (
        (speed != 0) & (speed < threshold(top_speed, jam_factor)) & ~F.isnan(top_speed)
    )


def label(jam_flag: Column) -> Column:
    """Map a jam flag to its class label."""
    return F.when(jam_flag, JAM_LABEL).otherwise(FREE_LABEL)


def jam_count_aggs() -> list[Column]:
    """Return the ``n_examples`` and ``n_jams`` aggregate expressions for training examples."""
    return [F.count("*").alias("n_examples"), F.count_if("jam").alias("n_jams")]


def jam_total_aggs() -> list[Column]:
    """Return expressions that roll up :func:`jam_count_aggs` into ``n_examples``, ``n_jams`` and ``jam_share``."""
    n_examples = F.sum("n_examples")
    n_jams = F.sum("n_jams")
    return [
        n_examples.alias("n_examples"),
        n_jams.alias("n_jams"),
        (n_jams / n_examples).alias("jam_share"),
    ]
