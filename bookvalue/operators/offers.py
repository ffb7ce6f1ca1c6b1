"""Compute expected values, next best offers and ranked lists from propensity scores."""

from collections.abc import Mapping
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    rint,
    row_number,
    when,
)

from bookvalue.assumptions import (
    HOUSING_LOAN,
    PERSONAL_LOAN,
    PRODUCTS,
    TERM_DEPOSIT,
    Product,
    ProductValues,
)
from bookvalue.functions.numeric import to_cents, clip, or_zero, round_half_even
from bookvalue.functions.records import with_pushdown_barrier, build_struct
from bookvalue.operators.customer_lists import SearchQuery
from bookvalue.operators.joins import broadcast_if_small
from bookvalue.operators.ordering import (
    log_bucket,
    find_cutoff_buckets,
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from bookvalue.sources.schemas import BEST_OFFER, PROPENSITIES, RECOMMENDATIONS

PerProduct = Mapping[Product, Column]

TARGET_LIST_LENGTH = 500


def sale_values(values: ProductValues = ProductValues()) -> PerProduct:
    """Return each product's sale value. The term deposit's is null if the balance is null."""
    clipped_balance = clip(col("balance"), 0)
    return {
        TERM_DEPOSIT: values.deposit_floor
        + values.deposit_balance_share * clipped_balance,
        HOUSING_LOAN: lit(float(values.housing_value)),
        PERSONAL_LOAN: lit(float(values.personal_value)),
    }


def offerable_propensity(product: Product) -> Column:
    """Return the propensity to buy; null for a loan unless the customer is known not to hold it."""
    propensity = col(product.propensity)
    return (
        when(col(product.outcome) == "no", propensity)
        if product.is_holding
        else propensity
    )


def expected_values(value_by_product: PerProduct) -> PerProduct:
    """Return the unrounded expected value of each offer, or null if it cannot be offered."""
    return {
        product: offerable_propensity(product) * value_by_product[product]
        for product in PRODUCTS
    }


def select_best_offer(ev_by_product: PerProduct) -> tuple[Column, Column]:
    """Return the title and expected value of the best offer, or nulls if there is none."""
    best_ev = greatest(*ev_by_product.values())
    return (
        coalesce(*(when(ev_by_product[p] == best_ev, p.title) for p in PRODUCTS)),
        best_ev,
    )


def with_offers(
    scores: DataFrame, values: ProductValues = ProductValues()
) -> DataFrame:
    """Add per-offer values, the next best offer and the total expected (opportunity) value."""
    return scores.withColumns(_offer_columns(values))


@cache
def _offer_columns(values: ProductValues) -> dict[str, Column]:
    value_by_product = sale_values(values)
    ev_by_product = expected_values(value_by_product)
    title, best_ev = select_best_offer(ev_by_product)
    return {
        **{
            f"value_{product.key}": rint(value_by_product[product])
            for product in PRODUCTS
        },
        **{
            f"ev_{product.key}": round_half_even(ev_by_product[product], 2)
            for product in PRODUCTS
        },
        "next_best_offer": title,
        "nbo_expected_value": round_half_even(best_ev, 2),
        "opportunity_value": round_half_even(
            reduce(add, map(or_zero, ev_by_product.values())), 2
        ),
    }


def opportunity_sort_order() -> list[Column]:
    return [desc("opportunity_value"), asc("customer_id")]


def build_recommendations(offers: DataFrame, *extra_columns: str) -> DataFrame:
    """Rank all customers by opportunity value, keeping their offers and any ``extra_columns``."""
    columns = [
        name
        for name in (*RECOMMENDATIONS, *extra_columns)
        if name != "opportunity_rank"
    ]
    return with_row_number(
        offers.select(*columns), opportunity_sort_order(), name="opportunity_rank"
    )


def get_top_opportunities(
    offers: DataFrame, limit: int = TARGET_LIST_LENGTH
) -> DataFrame:
    """Return the top ``limit`` customers with all their columns, without ranking the rest."""
    top_df = top_n_per_group(
        offers, opportunity_sort_order(), limit, name="opportunity_rank"
    )
    return top_df.withColumn("opportunity_rank", col("opportunity_rank").cast("bigint"))


def build_target_list(offers: DataFrame, limit: int = TARGET_LIST_LENGTH) -> DataFrame:
    """Return the highest-priority customers to call, with their best offer and its value."""
    return get_top_opportunities(offers, limit).select(
        "opportunity_rank",
        "customer_id",
        "age",
        "job",
        "balance",
        *(round_half_even(name, 3).alias(name) for name in PROPENSITIES),
        *BEST_OFFER,
    )


def search_target_list(targets: DataFrame, search: SearchQuery) -> DataFrame:
    """Filter :func:`build_target_list` rows to those whose customer id or job contains the text."""
    # Unpartitioned windows are safe here because a target list is small.
    row_count = count("*").over(Window.partitionBy())
    position = row_number().over(
        Window.orderBy(search.order(targets), "opportunity_rank")
    )
    matched_df = targets.withColumn("listed", row_count).filter(
        search.matches("customer_id", "job")
    )
    return matched_df.select(
        position.alias("position"), *targets.columns, row_count.alias("shown"), "listed"
    )


def rank_offers(
    scores: DataFrame, values: ProductValues = ProductValues()
) -> DataFrame:
    """Return one row per eligible offer, ranked within its customer and within its product."""
    ev_by_product = expected_values(sale_values(values))
    offers = []
    for index, product in enumerate(PRODUCTS):
        product_ev = ev_by_product[product]
        outranked_flags = [
            ev_by_product[earlier] >= product_ev for earlier in PRODUCTS[:index]
        ]
        outranked_flags += [
            ev_by_product[later] > product_ev for later in PRODUCTS[index + 1 :]
        ]
        position = sum(
            (when(flag, 1).otherwise(0) for flag in outranked_flags), start=1
        )
        offers.append(
            build_struct(
                product=product.title,
                expected_value=product_ev,
                offer_position=position,
            )
        )
    offers_df = scores.select("customer_id", inline(array(*offers))).filter(
        isnotnull("expected_value")
    )
    order_by = [desc("expected_value"), "customer_id"]
    ranked_df = with_row_number(
        offers_df, order_by, by=["product"], name="product_rank", few_groups=True
    )
    return ranked_df.select(*offers_df.columns, "product_rank")


def build_branch_call_lists(offers: DataFrame, branches: DataFrame) -> DataFrame:
    """Return each branch's top customers up to its call capacity, with cumulative opportunity.

    Candidates are pre-filtered using counts per value bucket, so only slightly more rows than the
    call lists contain are sorted, regardless of branch size.
    """
    capacities_df = branches.filter(col("call_capacity") > 0).select(
        "branch_id", "call_capacity"
    )
    offer_columns = with_pushdown_barrier(
        next_best_offer=col("next_best_offer"),
        opportunity_value=col("opportunity_value"),
    )
    candidates_df = (
        offers.select("branch_id", "customer_id", offer_columns)
        .filter(isnotnull("next_best_offer"))
        .join(broadcast_if_small(capacities_df), "branch_id")
    )
    cutoffs_df = find_cutoff_buckets(
        candidates_df, "opportunity_value", "call_capacity", by=["branch_id"]
    )
    cutoff_bucket = col("cutoff_class")
    meets_cutoff = cutoff_bucket.isNull() | (
        log_bucket("opportunity_value") >= cutoff_bucket
    )
    shortlist_df = (
        candidates_df.join(broadcast_if_small(cutoffs_df), "branch_id", "left")
        .filter(meets_cutoff)
        .withColumns({"calls": lit(1), "cents": to_cents("opportunity_value")})
    )
    cumulative_df = with_running_totals(
        shortlist_df, opportunity_sort_order(), ["calls", "cents"], by=["branch_id"]
    )
    return cumulative_df.filter(col("calls_through") <= col("call_capacity")).select(
        "branch_id",
        col("calls_through").cast("int").alias("call_order"),
        "customer_id",
        "next_best_offer",
        "opportunity_value",
        (col("cents_through") / 100).alias("cum_opportunity"),
    )
