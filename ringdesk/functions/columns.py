"""Small helpers shared by all column expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a `Column`; return a `Column` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def false_if_null(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite; null input returns null."""
    return F.abs(value) <= sys.float_info.max


def hashed_uniform(*values: ColumnOrName, seed: int) -> Column:
    """Hash the values and seed to a uniform pseudorandom number in (0, 1).

    Unlike `rand`, the result is deterministic regardless of row order or task retries.
    """
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 12)
    return (hash_bits + 0.5) / float(2**52)


def round_for_exact_sum(value: Column, fraction_bits: int) -> Column:
    """Round to a binary fraction so sums below 2**(53 - fraction_bits) are order-independent."""
    scale = float(2**fraction_bits)
    return F.rint(value * scale) / scale
