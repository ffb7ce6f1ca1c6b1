"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

import io
import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bookvalue.queries import sql
from bookvalue.queries.catalog import get_named_queries
from bookvalue.sources.schemas import TABLES


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of tuples, normalizing timestamps to UTC."""
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return non_numeric, [value for value in row if isinstance(value, int)], rounded


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    left, right = (
        sorted(
            (
                collect_rows(data)
                if isinstance(data, DataFrame)
                else map(_normalize_value, data)
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    mismatches = [pair for pair in zip(left, right) if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def run_reference_sql(
    name: str, data_dir: str, **filters: str
) -> tuple[list[str], list[tuple]]:
    """Run a query's SQL in DuckDB with optional per-table filters; return its columns and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            source = (
                f"FROM '{data_dir}/{table}.parquet' WHERE {filters.get(table, 'true')}"
            )
            connection.execute(f"CREATE VIEW {table} AS {source}")
        result = connection.sql(sql.load_statement(name))
        return list(result.columns), result.fetchall()


def assert_matches_reference_sql(
    result_df: DataFrame, name: str, data_dir: str, **filters: str
) -> None:
    """Assert that the result matches the reference SQL on the columns that the SQL returns."""
    columns, expected = run_reference_sql(name, data_dir, **filters)
    assert_same_rows(result_df.select(columns), expected)


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run named queries concurrently. Each future holds its result as an Arrow table."""
    queries = get_named_queries()
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def pairwise_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count 0.5)."""
    labels, scores = np.asarray(labels, dtype=bool), np.asarray(scores)
    negative_scores = scores[~labels]
    return np.mean(
        [(np.sign(score - negative_scores).mean() + 1) / 2 for score in scores[labels]]
    )
