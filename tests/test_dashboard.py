import math

import pytest

from bookvalue.operators import panels, portfolio
from bookvalue.operators.customer_lists import SearchQuery, explore
from bookvalue.operators.valuation import build_valued_book
from bookvalue.sources.schemas import PREDICTIONS
from bookvalue.sources.tables import load_table, write_table
from tests.comparison import collect_rows
from tests.samples import make_df, make_prediction

# Maps each stored panel to the full-book query it must match when run on a view's customers.
PANELS = {
    "headline": "portfolio_headline",
    "tiers": "portfolio_value_tiers",
    "segment_values": "portfolio_segment_values",
    "group_comparison": "portfolio_group_comparison",
    "bridge": "portfolio_value_bridge",
    "histograms": "portfolio_histograms",
    "drivers": "portfolio_value_drivers",
    "yearly_projection": "portfolio_yearly_projection",
    "pareto_curve": "portfolio_pareto_curve",
    "scatter_points": "portfolio_scatter_sample",
    "quadrants": "portfolio_quadrant_totals",
}
VIEW_CONDITIONS = {
    1: "true",
    3: "gender = 'Female'",
    5: "credit_tier = 'Fair' AND active_member = 1",
    6: "product_segment = '' AND age_group = 'Adult'",
    7: "false",
}


def test_constant_values_yield_zero_correlation_and_unit_width_bins(spark):
    rows = [
        make_prediction(f"K{index}", health_score=0.1, tenure=index)
        for index in range(23)
    ]
    book_df = build_valued_book(make_df(spark, PREDICTIONS, rows).repartition(7))
    assert set(
        collect_rows(
            panels.compute_panel(book_df, panels.value_drivers()), "correlation"
        )
    ) == {(0,)}
    non_empty_bins_df = portfolio.compute_histograms(
        book_df, metrics=["health_score"]
    ).filter("customers > 0")
    assert collect_rows(non_empty_bins_df) == [("health_score", 0, 0.1, 1.1, 23)]


def test_explore_sorts_text_in_dictionary_order(spark):
    tiers = ["a", "A", "b", "B", "Élite", "Excellent", None]
    rows = [
        make_prediction(f"K{9 - index}", credit_tier=tier)
        for index, tier in enumerate(tiers)
    ]
    book_df = build_valued_book(make_df(spark, PREDICTIONS, rows))
    page_df = explore(book_df, SearchQuery(sort_by="credit_tier")).orderBy("position")
    assert [row.credit_tier for row in page_df.collect()] == tiers
    with pytest.raises(ValueError, match="no column"):
        explore(book_df, SearchQuery(sort_by="salary"))
