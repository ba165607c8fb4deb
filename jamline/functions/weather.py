"""Weather flags derived from the ``rainfall`` and ``temperature`` string columns of a reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamline.functions.parsing import parse_finite


def is_wet(unknown: bool | None = False) -> Column:
    """Return whether the rainfall is above zero, or ``unknown`` if it is not a finite number."""
    return F.coalesce(parse_finite(F.col("rainfall")) > 0, F.lit(unknown))


def is_below_freezing(unknown: bool | None = False) -> Column:
    """Return whether the temperature is below zero, or ``unknown`` if it is not a finite number."""
    return F.coalesce(parse_finite(F.col("temperature")) < 0, F.lit(unknown))
