"""Helpers for structs and literals, used to build results with a fixed set of rows."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit, struct


def build_struct(**fields: object) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap new columns for a ``select`` in a generator so they are evaluated only there.

    Catalyst inlines a column's expression into every downstream filter and join condition that
    references it. For a large expression this costs far more than predicate pushdown saves.
    Predicates on a generator's output cannot be pushed through it.
    """
    return inline(array(build_struct(**columns)))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array sent to the JVM at once; ``lit`` makes a call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def create_constant_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: str
) -> DataFrame:
    """Create a small DataFrame from literal rows with the given column names and types.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows it is small.
    """
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    inline_expr = inline(constant_array(records, f"struct<{fields}>"))
    return spark.range(1, numPartitions=1).select(inline_expr)
