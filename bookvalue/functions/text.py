"""Expressions for parsing and searching string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, lower, when

from bookvalue.functions.numeric import ColumnOrName, as_column, finite_or_null

# Stricter than a plain cast, which also accepts values such as '12f', '0x1p3' and 'Infinity'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def yes_flag(value: ColumnOrName) -> Column:
    """Return 1 if the value is exactly ``yes`` and 0 for anything else, including null."""
    return as_column(value).eqNullSafe("yes").cast("int")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign, exponent and padding spaces; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from an optional sign and ASCII digits; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def contains_text(text: ColumnOrName, substring: str) -> Column:
    """Check for a case-insensitive literal substring match, without wildcards."""
    return contains(lower(text), lower(lit(substring)))
