"""Allocate at most one offer per customer, subject to per-product quotas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, desc, isnotnull, lit, when

from bookvalue.assumptions import PRODUCTS, Product, ProductValues
from bookvalue.functions.records import with_pushdown_barrier
from bookvalue.operators.offers import (
    PerProduct,
    select_best_offer,
    expected_values,
    sale_values,
)
from bookvalue.operators.ordering import (
    log_bucket,
    find_cutoff_buckets,
    with_row_number,
)


def allocate_offers(
    scores: DataFrame,
    quotas: Mapping[Product, int],
    values: ProductValues = ProductValues(),
) -> DataFrame:
    """Allocate offers greedily by descending expected value, one per customer and within quotas.

    Ties are broken by customer id, then by product order. The result of the sequential greedy
    algorithm is fully determined by the last customer each product accepts. These cutoffs are
    found by deferred acceptance: every customer is matched to their best eligible offer, and each
    oversubscribed product tightens its cutoff to fit its quota. Rejected customers fall back to
    lower-value offers, which cannot affect the highest cutoff. Each iteration therefore finalises
    one more product, so there are at most as many iterations as products.
    """
    eligible_offers = {
        product: when((value > 0) & lit(quotas[product] > 0), value)
        for product, value in expected_values(sale_values(values)).items()
    }
    cutoffs: dict[str, Row] = {}
    for _ in PRODUCTS:
        new_cutoffs = _find_quota_cutoffs(
            _select_best_eligible_offers(scores, eligible_offers, cutoffs), quotas
        )
        if not new_cutoffs:
            break
        cutoffs |= new_cutoffs
    return _select_best_eligible_offers(scores, eligible_offers, cutoffs)


def _select_best_eligible_offers(
    scores: DataFrame, offers: PerProduct, cutoffs: Mapping[str, Row]
) -> DataFrame:
    """Select each customer's best offer among those that meet the product's cutoff."""
    eligible_offers = dict(offers)
    for product, value in offers.items():
        if cutoff := cutoffs.get(product.title):
            wins_tie = (value == cutoff.expected_value) & (
                col("customer_id") <= cutoff.customer_id
            )
            eligible_offers[product] = when(
                (value > cutoff.expected_value) | wins_tie, value
            )
    best_product, best_value = select_best_offer(
        {product: col(product.key) for product in PRODUCTS}
    )
    return (
        scores.select(
            "customer_id", *(value.alias(p.key) for p, value in eligible_offers.items())
        )
        .select(
            "customer_id",
            with_pushdown_barrier(product=best_product, expected_value=best_value),
        )
        .filter(isnotnull("expected_value"))
    )


def _find_quota_cutoffs(
    candidates: DataFrame, quotas: Mapping[Product, int]
) -> dict[str, Row]:
    """Return the last candidate within quota for each oversubscribed product, keyed by title."""
    quota = coalesce(*(when(col("product") == p.title, quotas[p]) for p in PRODUCTS))
    candidates_with_quota = candidates.withColumn("quota", quota)
    cutoff_buckets = find_cutoff_buckets(
        candidates_with_quota, "expected_value", "quota", by=["product"]
    )
    # There is one cutoff bucket per product, and only the candidates in it need ranking.
    boundary_candidates = candidates.withColumn(
        "cutoff_class", log_bucket("expected_value")
    ).join(broadcast(cutoff_buckets), ["product", "cutoff_class"])
    order_by = [desc("expected_value"), "customer_id"]
    ranked = with_row_number(
        boundary_candidates, order_by, by=["product"], few_groups=True
    )
    last_accepted = ranked.filter(col("position") == col("places_left"))
    return {row.product: row for row in last_accepted.collect()}
