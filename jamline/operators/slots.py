"""Bitmaps of five-minute slots, used to count distinct slots without shuffling one row per slot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamline.functions.clock import FIVE_MINUTES, time_slot_index


def build_slot_bitmaps(examples: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the ``observed`` and ``jammed`` bitmaps and ``n_examples`` per key and 64-slot ``word``."""
    with_slot = examples.withColumn(
        "slot", time_slot_index(F.col("measured_at"), FIVE_MINUTES)
    )
    slot_mask = F.expr("shiftleft(1L, CAST(slot % 64 AS int))")
    return with_slot.groupBy(*keys, F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(slot_mask).alias("observed"),
        F.bit_or(F.when(F.col("jam"), slot_mask).otherwise(0)).alias("jammed"),
        F.count("*").alias("n_examples"),
    )


def count_slots(bitmap: Column) -> Column:
    """Return an aggregate expression that counts the slots set in a bitmap column with one row per word."""
    return F.sum(F.bit_count(bitmap))
