"""General-purpose column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_FRACTION = 0.2
SEED = 12345


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row: ``df.withColumn(name, evaluate_once(value))``.

    Spark inlines a projected expression into every filter that references it, but not across a
    generator. Exploding a single-element array therefore avoids repeating work such as parsing.
    """
    return F.explode(F.array(value))


def constant_key(value: Column) -> Column:
    """Return a constant join key. Spark would constant-fold a plain literal and plan a nested loop join."""
    return evaluate_once(value)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once inside an expression that uses it several times."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_rejection_reason(**conditions: Column) -> Column:
    """Return the name of the first matching rejection condition, or null if none match."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def flag_rejected_rows(df: DataFrame, **conditions: Column) -> DataFrame:
    """Fill null ``reason`` values with the name of the first matching rejection condition."""
    return df.withColumn(
        "reason", F.coalesce("reason", first_rejection_reason(**conditions))
    )


def random_split(
    *key_cols: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to 'test' with probability ``test_share``, otherwise to 'train'.

    The split hashes the seed and key columns, so it is deterministic regardless of row order,
    partitioning or task retries.
    """
    if not 0 <= test_share < 1:
        raise ValueError(
            f"the test share must be at least 0 and below 1, not {test_share}"
        )
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *key_cols), 11
    ) / float(2**53)
    return F.when(normalized_hash < test_share, "test").otherwise("train")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    micros_per_day = 86_400_000_000
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
    )
