"""Rounding, clipping, division and sum expressions with explicit null handling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rint, try_divide, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even as NumPy does: scale the double, round it and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation of a double, so they round
    some half cents in the opposite direction.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(value, lit(0.0))


def clip(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clip a value to a range. Preserves nulls, whereas ``greatest`` would return the bound."""
    clipped = when(value < lower, lower)
    if upper is not None:
        clipped = clipped.when(value > upper, upper)
    return clipped.otherwise(value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if either operand is null or the denominator is 0."""
    return or_zero(try_divide(numerator, denominator))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, stored as a double to avoid overflow."""
    return rint(as_column(amount) * 100)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts rounded to cents, returning 0 if there are no non-null values.

    Sums of whole cents are exact below 2**53, so the total does not depend on partitioning.
    """
    return or_zero(F.sum(to_cents(amount))) / 100
