"""Test that approximate results stay within their documented error bounds."""

import math
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from bookvalue.models.risk_groups import assign_risk_groups
from bookvalue.queries.offers import priced_offers
from bookvalue.queries.valuation import valued_book
from bookvalue.sources.schemas import PREDICTIONS
from tests import samples
from tests.comparison import run_queries, to_pandas

QUERIES = (
    "approx_campaign_profile",
    "approx_value_quantiles",
    "approx_score_quality",
    "approx_opportunity_concentration",
    "isotonic_calibration_fit",
    "prediction_group_clustering",
)


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables", "narrow_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(scattered, data_dir):
    futures = run_queries(scattered, QUERIES, data_dir)
    return {name: future.result().to_pandas() for name, future in futures.items()}


def rank_error(values: pd.Series, value: float, target_rank: float) -> float:
    """Return the distance from the target rank to the value's nearest ascending rank.

    The value must occur in the series.
    """
    min_rank = (values < value).sum() + 1
    max_rank = (values <= value).sum()
    assert min_rank <= max_rank
    return max(min_rank - target_rank, target_rank - max_rank, 0)


@pytest.mark.parametrize(
    "chances",
    [
        list(np.random.default_rng(0).beta(1, 4, 18)),
        [0.0, 1.0, *(0.3 + np.random.default_rng(1).random(14) * 1e-9)],
        [0.2] * 8 + [0.2000001, 0.21, 0.5, 0.51, 0.9, 0.91],
        [0.1, 0.1, 0.7],
    ],
    ids=["spread", "tight", "tied", "two values"],
)
def test_risk_group_clustering_is_near_optimal(spark, chances):
    rows = [
        samples.make_prediction(
            f"K{index}", predicted_value=1, prediction_confidence=probability
        )
        for index, probability in enumerate(chances)
    ]
    actual = to_pandas(assign_risk_groups(samples.make_df(spark, PREDICTIONS, rows)))
    sorted_probs = np.sort(chances)
    num_groups = min(5, len(set(chances)))
    optimal_sse = min(
        sum(
            sorted_probs[start:end].var() * (end - start)
            for start, end in pairwise((0, *splits, len(sorted_probs)))
        )
        for splits in combinations(range(1, len(sorted_probs)), num_groups - 1)
    )
    assert actual.risk_group.nunique() == num_groups
    assert (
        (actual.churn_probability - actual.centre) ** 2
    ).sum() <= 1.05 * optimal_sse + 1e-30
