"""Portfolio dashboard queries over the valued book."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bookvalue.operators import facets, panels, portfolio
from bookvalue.operators.customer_lists import (
    SearchQuery,
    explore,
    explore_views,
    priority_lists,
)
from bookvalue.operators.joins import union_all
from bookvalue.plans import dashboard
from bookvalue.queries.valuation import valued_book
from bookvalue.sources.scratch import materialize, new_scratch_path
from bookvalue.sources.tables import load_table

EXPLORER_REQUESTS = (
    SearchQuery("MIG_", sort_by="clv", descending=True),
    SearchQuery("17", sort_by="credit_tier"),
    SearchQuery(sort_by="balance"),
)
VIEW_EXPLORER_REQUESTS = (
    SearchQuery(sort_by="churn_probability", descending=True),
    SearchQuery("ü", sort_by="tenure"),
    SearchQuery("20", sort_by="clv", descending=True),
)


def portfolio_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels and return the headline KPIs for each saved view."""
    book = valued_book(spark, data_dir)
    views_df = load_table(spark, data_dir, "portfolio_views")
    return dashboard.write_panels(book, views_df, new_scratch_path(spark, "dashboard"))


def portfolio_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book-level CLV, predicted churn, loss-making accounts and value at risk."""
    return panels.compute_panel(valued_book(spark, data_dir), panels.headline_kpis())


def clv_book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, mean and exact median CLV, negative-CLV and churner counts, and mean risk."""
    return portfolio.summarize_book(valued_book(spark, data_dir))


def portfolio_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's filter values in display order, with customer counts."""
    return facets.facet_values(valued_book(spark, data_dir))


def portfolio_facet_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup table of headline KPIs for each combination of the six filters."""
    return dashboard.write_facet_lookup(
        valued_book(spark, data_dir), new_scratch_path(spark, "facets")
    )


def portfolio_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer count and share of positive CLV for each of the four value tiers."""
    return panels.compute_panel(valued_book(spark, data_dir), panels.value_tiers())


def portfolio_segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean CLV and mix by age group, tenure group, credit tier and product segment."""
    return portfolio.segment_values(valued_book(spark, data_dir))


def portfolio_group_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CLV and predicted churn by member activity status and by gender."""
    return panels.compute_panel(valued_book(spark, data_dir), panels.group_comparison())


def portfolio_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean CLV waterfall from revenue through costs, credit risk and retention."""
    return panels.compute_panel(valued_book(spark, data_dir), panels.value_bridge())


def portfolio_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of CLV and health score, each with eight equal-width bins."""
    return portfolio.compute_histograms(valued_book(spark, data_dir))


def portfolio_value_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate CLV with balance, product count, health score, credit score and tenure."""
    return panels.compute_panel(valued_book(spark, data_dir), panels.value_drivers())


def portfolio_yearly_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the total and mean discounted contribution for each of five years."""
    return panels.compute_panel(
        valued_book(spark, data_dir), panels.yearly_projection()
    )


def portfolio_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto curve of positive CLV, marking the top 20% of customers."""
    return portfolio.pareto_curve(valued_book(spark, data_dir))


def portfolio_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a retention action by comparing CLV and churn risk with the means."""
    return dashboard.write_quadrants(
        valued_book(spark, data_dir), new_scratch_path(spark, "quadrants")
    )


def portfolio_quadrant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer count and CLV by retention action."""
    return portfolio.quadrant_summary(
        portfolio.compute_quadrants(valued_book(spark, data_dir))
    )


def portfolio_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2,000 evenly spaced customers for the CLV vs. churn risk scatter plot."""
    return portfolio.sample_scatter_points(valued_book(spark, data_dir))


def retention_priority_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten likely churners by CLV for each saved view."""
    return priority_lists(
        valued_book(spark, data_dir), load_table(spark, data_dir, "portfolio_views")
    )


def _run_paged_searches(
    book: DataFrame,
    requests: tuple[SearchQuery, ...],
    fetch_page: Callable[[DataFrame, SearchQuery], DataFrame],
) -> DataFrame:
    """Run each search and union the result pages, tagged with a 1-based request number.

    The book is materialized first to avoid recomputing the valuation for each request.
    """
    display_columns = (
        "customer_id",
        "risk_adjusted_clv",
        "churn_probability",
        *panels.VALUE_DRIVERS,
    )
    book = materialize(book.select(*display_columns, *facets.FACETS))
    return union_all(
        fetch_page(book, search).select(lit(request_id).alias("request"), "*")
        for request_id, search in enumerate(requests, start=1)
    )


def customer_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page and match count for each search in ``EXPLORER_REQUESTS``."""
    pages_df = _run_paged_searches(
        valued_book(spark, data_dir), EXPLORER_REQUESTS, explore
    )
    return pages_df.drop("tenure", "products_number", "active")


def portfolio_view_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page and match count per saved view for each ``VIEW_EXPLORER_REQUESTS`` entry."""
    views_df = load_table(spark, data_dir, "portfolio_views")
    pages_df = _run_paged_searches(
        valued_book(spark, data_dir),
        VIEW_EXPLORER_REQUESTS,
        lambda book, search: explore_views(book, views_df, search),
    )
    return pages_df.select(
        "view_id", *pages_df.drop("view_id", "value_class", "churn_high").columns
    )


def branch_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CLV, value at risk and top-decile concentration per branch."""
    branches_df = load_table(spark, data_dir, "branches")
    return portfolio.compute_branch_concentration(
        valued_book(spark, data_dir), branches_df
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of CLV, overall and per product segment."""
    return portfolio.approx_value_quantiles(valued_book(spark, data_dir))
