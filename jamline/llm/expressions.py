"""Built-in expressions over texts and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def null_to_empty(text: Column) -> Column:
    """The text, or the empty text for null."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def count_characters(text: Column, character_class: str) -> Column:
    """How many characters of a text belong to a class such as ``[a-z]``."""
    return F.regexp_count(null_to_empty(text), F.lit(character_class))


def indices(count: Column) -> Column:
    """The numbers from 0 up to but not including ``count``; none if it is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingle_at(words: Column, start: Column, width: int) -> Column:
    """The ``width`` words from index ``start`` on, joined by spaces."""
    return F.concat_ws(" ", F.slice(words, start + 1, width))


def build_shingles(words: Column, width: int) -> Column:
    """Every run of ``width`` words; fewer words are one run. Pass a plain column or a value bound by :func:`let`."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    return F.transform(starts, lambda start: shingle_at(words, start, width))


def hash_shingles(words: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` words, at a fraction of the cost of spelling the runs out."""

    def combine(hashes: Column) -> Column:
        starts = indices(F.size(hashes) - width + 1)
        return F.transform(
            starts,
            lambda i: F.xxhash64(*(hashes[i + offset] for offset in range(width))),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), combine)


def total(values: Column, data_type: str = "bigint") -> Column:
    """The sum of an array."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda so_far, value: so_far + value
    )


def prefix_sums(values: Column) -> Column:
    """The prefix sums of an array of integers, in a logarithmic number of passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda value, i: value + F.coalesce(F.get(sums, i - distance), F.lit(0)),
        )

    return let(
        values,
        lambda v: F.aggregate(
            indices(F.ceil(F.log2(F.size(v))).cast("int")), v, add_shifted
        ),
    )


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` for counts; 0 if there is nothing to count."""
    return part / F.greatest(whole, F.lit(1))
