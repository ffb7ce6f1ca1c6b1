"""Query lookup by name and temporary view registration for ad-hoc SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookvalue.queries import (
    campaign,
    modelling,
    offers,
    portfolio,
    score_quality,
    streams,
    valuation,
)
from bookvalue.sources.documents import exists
from bookvalue.sources.schemas import TABLES
from bookvalue.sources.tables import load_table, table_path, write_table

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            valuation,
            portfolio,
            campaign,
            modelling,
            score_quality,
            offers,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def export_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run the named query on the tables in ``data_dir`` and write the result to ``<name>.parquet``."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    return write_table(queries[name](spark, data_dir), f"{output}/{name}.parquet")


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the tables in ``data_dir`` as temporary views and return the view names.

    Also registers the derived ``book`` and ``offers`` views when their source tables exist.
    """
    existing_tables = [
        name for name in TABLES if exists(spark, table_path(data_dir, name))
    ]
    views = {name: load_table(spark, data_dir, name) for name in existing_tables}
    if "churn_predictions" in existing_tables:
        views["book"] = valuation.valued_book(spark, data_dir)
    if "propensity_scores" in existing_tables:
        views["offers"] = offers.priced_offers(spark, data_dir)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
