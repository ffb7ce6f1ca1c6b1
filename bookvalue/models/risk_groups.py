"""Risk groups from k-means clustering of churn probability, with an approximation guarantee.

Lloyd's algorithm is sensitive to initialization and may converge far from the optimum. In one
dimension a histogram can be clustered optimally (Fisher, 1958), so Spark aggregates customers
into bins, which are refined until the clustering is provably close to optimal.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    var_pop,
    when,
)

from bookvalue.operators.valuation import churn_probability, has_valid_prediction

_BINS_PER_PASS = 1024
_RANGES_PER_PASS = 16


class _Bin(NamedTuple):
    low: float
    high: float
    customers: int
    mean: float
    scatter: float


def assign_risk_groups(
    predictions: DataFrame, n_groups: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Assign each valid prediction a ``risk_group``, numbered from 1 by ascending ``centre``.

    The within-cluster sum of squared errors (SSE) is at most ``1 + tolerance`` times the optimum.
    """
    scored = predictions.filter(has_valid_prediction()).select(
        "customer_id", churn_probability().alias("churn_probability")
    )
    risk_group = lit(None).cast("int")
    centre = lit(None).cast("double")
    for group_id, bins in enumerate(
        _cluster_bins(scored, n_groups, tolerance), start=1
    ):
        meets_threshold = col("churn_probability") >= bins[0].low
        mean = np.average([b.mean for b in bins], weights=[b.customers for b in bins])
        risk_group = when(meets_threshold, group_id).otherwise(risk_group)
        centre = when(meets_threshold, float(mean)).otherwise(centre)
    return scored.withColumns({"risk_group": risk_group, "centre": centre})


def _cluster_bins(
    scored: DataFrame, n_groups: int, tolerance: float
) -> list[list[_Bin]]:
    bins = _compute_histogram(scored, [(0.0, 1.0)])
    while bins:
        breaks, between_sse = _find_optimal_breaks(bins, min(n_groups, len(bins)))
        within_sse = sum(b.scatter for b in bins)
        # Replacing each value with its bin mean changes the square root of any clustering's cost
        # by at most sqrt(within_sse).
        lower_bound = max(math.sqrt(between_sse) - math.sqrt(within_sse), 0) ** 2
        converged = (
            len(bins) >= n_groups
            and between_sse + within_sse <= (1 + tolerance) * lower_bound
        )
        splittable = sorted(
            (b for b in bins if b.low < b.high), key=lambda b: -b.scatter
        )
        if converged or not splittable:
            return [bins[start:end] for start, end in pairwise(breaks)]
        to_refine = splittable[:_RANGES_PER_PASS]
        refined = _compute_histogram(scored, [(b.low, b.high) for b in to_refine])
        bins = sorted(set(bins).difference(to_refine).union(refined))
    return []


def _compute_histogram(
    scored: DataFrame, ranges: list[tuple[float, float]]
) -> list[_Bin]:
    """Split each closed range into equal-width bins and return statistics for the non-empty ones."""
    x = col("churn_probability")
    bins_per_range = _BINS_PER_PASS // len(ranges)
    bin_idx = coalesce(
        *(
            when(
                x.between(low, high),
                floor((x - low) / (high - low) * bins_per_range) + offset,
            )
            for offset, (low, high) in zip(
                range(0, 2 * _BINS_PER_PASS, bins_per_range + 1), ranges
            )
        )
    )
    is_constant = F.min(x) == F.max(x)
    bin_stats = scored.groupBy(bin_idx.alias("place")).agg(
        F.min(x),
        F.max(x),
        count("*"),
        when(is_constant, F.min(x)).otherwise(avg(x)),
        when(is_constant, 0.0).otherwise(var_pop(x) * count("*")),
    )
    return sorted(
        _Bin(*row[1:]) for row in bin_stats.filter(isnotnull("place")).collect()
    )


def _find_optimal_breaks(bins: list[_Bin], n_groups: int) -> tuple[list[int], float]:
    """Return the break indices that minimize the weighted SSE of the bin means, and that SSE."""
    means = np.array([b.mean for b in bins])
    weights = np.array([b.customers for b in bins], dtype=float)
    # cost[g, e] is the minimum cost of g groups over the first e bins; the last starts at start[g, e].
    cost = np.full((n_groups + 1, len(bins) + 1), np.inf)
    start = np.zeros(cost.shape, dtype=int)
    cost[0, 0] = 0
    for end in range(1, len(bins) + 1):
        deltas = means[:end] - means[end - 1]
        counts, sums, sums_sq = (
            np.cumsum((weights[:end] * deltas**p)[::-1])[::-1] for p in range(3)
        )
        candidate_costs = cost[:-1, :end] + np.maximum(sums_sq - sums**2 / counts, 0)
        cost[1:, end], start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)

    breaks = [len(bins)]
    for g in range(n_groups, 0, -1):
        breaks.insert(0, int(start[g, breaks[0]]))
    return breaks, float(cost[n_groups, -1])
