"""Jobs that write the tables behind the portfolio dashboard. Reruns overwrite the output."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from bookvalue.assumptions import Projection
from bookvalue.functions.records import build_struct
from bookvalue.operators import panels, portfolio
from bookvalue.operators.customer_lists import SearchQuery, explore, priority_lists
from bookvalue.operators.facets import (
    FACETS,
    Filters,
    facet_cube,
    filter_book,
    match_views,
)
from bookvalue.operators.joins import broadcast_if_small, join_null_safe
from bookvalue.operators.totals import RolledUpTotals
from bookvalue.plans.inputs import read_book
from bookvalue.session import run_concurrently
from bookvalue.sources.schemas import ECONOMICS, LIFETIME_VALUE, VIEWS
from bookvalue.sources.scratch import materialize
from bookvalue.sources.tables import read_table, write_table

_VIEW_KEY = ["view_id"]
_DASHBOARD_COLUMNS = (
    "customer_id",
    "predicted_value",
    *FACETS,
    *panels.VALUE_DRIVERS,
    *ECONOMICS,
    *LIFETIME_VALUE,
)


def refresh_dashboard(
    spark: SparkSession,
    book: str,
    views: str,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Write every dashboard panel for every saved view and return the headline KPIs.

    Writes one table ``<panel>.parquet`` per panel, with a ``view_id`` column.
    """
    book_df = read_book(spark, book)
    views_df = read_table(spark, views, VIEWS)
    return write_panels(book_df, views_df, output, projection)


def write_panels(
    book: DataFrame,
    views: DataFrame,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Write all panels for all views and return the headline KPIs.

    The book is materialized once. A view is a union of facet combinations, so additive metrics are
    pre-aggregated per combination and then rolled up. The other panels join customers to views only
    as input to an aggregation. The number of passes does not depend on the number of views.
    """
    spark = book.sparkSession
    totals = RolledUpTotals()
    additive_panels = {
        "headline": panels.headline_kpis(totals),
        "tiers": panels.value_tiers(totals),
        "group_comparison": panels.group_comparison(totals),
        "bridge": panels.value_bridge(projection, totals),
        "drivers": panels.value_drivers(totals),
        "yearly_projection": panels.yearly_projection(projection, totals),
    }
    bin_params = portfolio.histogram_bin_params(
        totals=totals
    ) | portfolio.quadrant_thresholds(totals)

    book = materialize(book.select(*_DASHBOARD_COLUMNS))
    facet_partials = book.groupBy(*FACETS).agg(
        *totals.partials(), *portfolio.segment_measures()
    )
    view_partials = materialize(match_views(facet_partials, views))
    # A view with no matching customers has only nulls here, so it gets the metrics of an empty book.
    grouped_by_view = (
        views.select(_VIEW_KEY)
        .join(view_partials, _VIEW_KEY, "left")
        .groupBy(_VIEW_KEY)
    )
    broadcast_tasks = [
        partial(
            broadcast_if_small,
            grouped_by_view.agg(
                build_struct(**additive_panels, **bin_params).alias("figures")
            ),
        ),
        partial(broadcast_if_small, view_partials.select(*_VIEW_KEY, *FACETS)),
    ]
    view_metrics, view_facets = run_concurrently(spark, broadcast_tasks)

    def join_views(df: DataFrame) -> DataFrame:
        return join_null_safe(df, view_facets, FACETS)

    view_bin_params = {name: col("figures")[name] for name in bin_params}
    book_with_params = (
        join_views(book).join(view_metrics, _VIEW_KEY).withColumns(view_bin_params)
    )
    quadrant_assignments = portfolio.place_in_quadrants(book_with_params, _VIEW_KEY)
    panel_builders = {
        "scatter_points": partial(portfolio.scatter_samples, book, join_views),
        "pareto_curve": partial(portfolio.pareto_curve, join_views(book), _VIEW_KEY),
        "segment_values": partial(
            portfolio.segments_of_groups, view_partials, _VIEW_KEY
        ),
        "histograms": partial(portfolio.count_bins, book_with_params, _VIEW_KEY),
        "quadrants": partial(
            portfolio.quadrant_summary, quadrant_assignments, _VIEW_KEY
        ),
        "priority_list": partial(priority_lists, book, views),
        **{
            name: partial(view_metrics.select, *_VIEW_KEY, inline(f"figures.{name}"))
            for name in additive_panels
        },
    }

    def write_panel(name: str) -> DataFrame:
        return write_table(panel_builders[name](), f"{output}/{name}.parquet")

    panel_dfs = run_concurrently(
        spark, [partial(write_panel, name) for name in panel_builders]
    )
    return dict(zip(panel_builders, panel_dfs))["headline"]


def explore_book(
    spark: SparkSession,
    book: str,
    output: str,
    filters: Filters = Filters(),
    search: SearchQuery = SearchQuery(),
) -> DataFrame:
    """Search and sort the filtered book, and write the first page as ``page.parquet``."""
    page = explore(filter_book(read_book(spark, book), **asdict(filters)), search)
    return write_table(page, f"{output}/page.parquet")


def build_facet_lookup(spark: SparkSession, book: str, output: str) -> DataFrame:
    """Precompute the headline KPIs for every filter combination as ``facet_lookup.parquet``."""
    return write_facet_lookup(read_book(spark, book), output)


def write_facet_lookup(book: DataFrame, output: str) -> DataFrame:
    return write_table(facet_cube(book), f"{output}/facet_lookup.parquet")


def assign_quadrants(spark: SparkSession, book: str, output: str) -> DataFrame:
    """Assign a retention action to every customer.

    Writes ``retention_actions.parquet`` and the totals per quadrant, ``quadrant_totals.parquet``.
    """
    return write_quadrants(read_book(spark, book), output)


def write_quadrants(book: DataFrame, output: str) -> DataFrame:
    quadrant_assignments = write_table(
        portfolio.compute_quadrants(book), f"{output}/retention_actions.parquet"
    )
    write_table(
        portfolio.quadrant_summary(quadrant_assignments),
        f"{output}/quadrant_totals.parquet",
    )
    return quadrant_assignments
