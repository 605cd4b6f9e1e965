"""Floating-point comparison, and number formatting for training files, profiles and exported models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance for floating-point error caused by differences in summation order.
FLOAT_TOLERANCE = 1e-9


def differs_beyond_tolerance(value: Column, reference: Column) -> Column:
    """Check whether two doubles differ by more than the floating-point tolerance."""
    return F.abs(value - reference) > FLOAT_TOLERANCE * (1 + F.abs(reference))


def two_decimals(value: Column) -> Column:
    """Format to exactly two decimal places, using half-even rounding on the exact binary value.

    1/8 gives 0.12 and 1/40 gives 0.03; ``round`` and ``bround`` each get one of the two wrong,
    because they round the decimal representation. Formatting is slow, so zeros take a fast path.
    """
    return F.when(value == 0, "0.00").otherwise(
        F.call_function("format_number", value, F.lit("0.00"))
    )


def double_text(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips: 3.0, 0.335, 2.5E-4.

    Before Java 19, a cast can emit extra digits in scientific notation (2.0E23 becomes
    1.9999999999999998E23), so long strings in that notation are retried at lower precision.
    """
    text = value.cast("string")
    magnitude = F.abs(value)
    candidates = [
        F.format_string(f"%.{precision}E", value) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ],
        text,
    )
    is_shortest = (magnitude >= 0.001) & (magnitude < 1e7) | (F.length(text) < 19)
    return F.when(is_shortest, text).otherwise(
        F.regexp_replace(shortest, r"([0-9])0*E\+?(-?)0*", "$1E$2")
    )


def format_doubles(values: Column, separator: str) -> Column:
    """Format an array of doubles as shortest round-trip strings, joined by ``separator``."""
    return F.array_join(F.transform(values, double_text), separator)
