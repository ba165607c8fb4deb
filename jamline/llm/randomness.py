"""Tests of whether a token was drawn at random from an encoding's alphabet, with built-in expressions only."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamline.llm.expressions import indices, let, total

# The character classes of the usual encodings of random bytes, smallest alphabet first.
ENCODINGS = {
    "decimal": [string.digits],
    "hex": [string.digits, "abcdef"],
    "upper_hex": [string.digits, "ABCDEF"],
    "base32": ["234567", string.ascii_uppercase],
    "base36": [string.digits, string.ascii_lowercase],
    "upper_base36": [string.digits, string.ascii_uppercase],
    "base62": [string.digits, string.ascii_uppercase, string.ascii_lowercase],
    "base64": ["+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase],
    "base64url": ["-_" + string.digits, string.ascii_uppercase, string.ascii_lowercase],
}


def infer_encoding(token: Column) -> Column:
    """The smallest encoding that can spell a token, or null if none can.

    Letters of one case without any digit are far more often a word than base 32 or 36. They are held against
    base 62, where they fail.
    """

    def spells(classes: list[str]) -> Column:
        fits = token.rlike(rf"\A[{''.join(classes)}]+\z")
        return fits & token.rlike("[0-9]") if len(classes) == 2 else fits

    return F.coalesce(
        *(F.when(spells(classes), name) for name, classes in ENCODINGS.items())
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """How often a random token of this length and encoding looks as orderly as this one.

    The battery has chi-squared tests of uniformity over the symbols and over their classes, a runs test and a
    serial-correlation test. The least p-value counts, times the number of tests, which holds however they depend.
    """
    classes = F.create_map(
        *(F.lit(part) for entry in ENCODINGS.items() for part in entry)
    )[encoding]

    def battery(alphabet: Column) -> Column:
        size = F.length(alphabet)

        def combined(codes: Column) -> Column:
            tests = [
                _symbol_frequency_test(codes, size),
                _character_class_test(token, classes, size),
            ]
            tests += [_runs_test(codes, size), _serial_correlation_test(codes, size)]
            return F.least(F.lit(1.0), len(tests) * F.least(*tests))

        symbols = F.regexp_extract_all(token, F.lit("."), 0)
        return let(
            F.transform(symbols, lambda symbol: F.instr(alphabet, symbol) - 1), combined
        )

    return F.when(encoding.isNotNull(), let(F.concat_ws("", classes), battery))


def normal_sf(z: Column) -> Column:
    """P(Z > z) for a standard normal Z, within 0.3% however far out (Börjesson and Sundberg, 1979)."""

    def tail(x: Column) -> Column:
        beyond = (
            F.exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * F.sqrt(x * x + 5.51))
        )
        return F.when(x >= 0, beyond).otherwise(1 - beyond)

    return let(z, tail)


def chi_squared_sf(statistic: Column, degrees: Column) -> Column:
    """P(X > statistic) for a chi-squared X, by the cube-root approximation of Wilson and Hilferty."""
    variance = 2 / (9 * degrees)
    return F.when(
        degrees > 0,
        normal_sf((F.cbrt(statistic / degrees) - 1 + variance) / F.sqrt(variance)),
    )


def _symbol_frequency_test(codes: Column, size: Column) -> Column:
    """Pearson's statistic over all symbols.

    In short tokens it is more skewed than its limit, so it is held against the chi-squared distribution that
    has its exact mean, variance and skewness for this length.
    """
    n = F.size(codes).cast("double")

    def squared_counts(ordered: Column) -> Column:
        ends = F.filter(
            indices(F.size(ordered)),
            lambda i: ~ordered[i].eqNullSafe(F.get(ordered, i + 1)),
        )
        counts = let(
            ends,
            lambda e: F.transform(
                e, lambda end, i: end - F.coalesce(F.get(e, i - 1), F.lit(-1))
            ),
        )
        return total(F.transform(counts, lambda count: F.pow(count, 2)), "double")

    statistic = let(F.sort_array(codes), squared_counts) * size / n - n
    variance = 2 * (size - 1) * (n - 1) / n
    degrees = 2 * variance / F.pow(2 + (size - 6) / n, 2)
    return F.when(
        n > 2,
        chi_squared_sf(
            degrees + (statistic - size + 1) * F.sqrt(2 * degrees / variance), degrees
        ),
    )


def _character_class_test(token: Column, classes: Column, size: Column) -> Column:
    """Pearson's statistic over digits, capitals and small letters, which has power where tokens are short."""

    def term(members: Column) -> Column:
        observed = F.length(token) - F.length(
            F.call_function("translate", token, members, F.lit(""))
        )
        expected = F.length(token) * (F.length(members) / size)
        return F.pow(observed - expected, 2) / expected

    return chi_squared_sf(
        total(F.transform(classes, term), "double"), F.size(classes) - 1
    )


def _runs_test(codes: Column, size: Column) -> Column:
    """Whether the token changes between the halves of the alphabet too seldom or too often."""
    sides = F.transform(codes, lambda code: F.signum(code - (size - 1) / 2))
    return let(sides, _autocorrelation_p_value)


def _serial_correlation_test(codes: Column, size: Column) -> Column:
    """Whether a symbol's place in the alphabet predicts that of the next."""
    standardized = F.transform(
        codes, lambda code: (code - (size - 1) / 2) / F.sqrt((size * size - 1) / 12)
    )
    return let(standardized, _autocorrelation_p_value)


def _autocorrelation_p_value(values: Column) -> Column:
    """The two-sided p-value of the sum of neighbours' products, for independent values of mean 0 and variance 1."""
    n_pairs = F.size(values) - 1
    products = total(
        F.transform(indices(n_pairs), lambda i: values[i] * values[i + 1]), "double"
    )
    return F.when(n_pairs > 0, 2 * normal_sf(F.abs(products) / F.sqrt(n_pairs)))
