"""Revalue the book under alternative assumptions and combine it with cross-sell opportunities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from bookvalue.assumptions import Projection
from bookvalue.functions.numeric import (
    or_zero,
    positive_part,
    round_half_even,
    safe_divide,
)
from bookvalue.functions.records import create_constant_df, build_struct
from bookvalue.operators.ordering import with_row_number
from bookvalue.operators.panels import TIER_LOWER_BOUNDS
from bookvalue.operators.valuation import (
    geometric_sum,
    risk_adjusted_margin,
    retention_factor,
    survival_probability,
)


def assumption_sensitivity(
    book: DataFrame,
    discount_pcts: Sequence[int] = (0, 5, 10, 15),
    horizons: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Revalue the book for every combination of discount rate and horizon in a single pass."""
    book_by_rate = (
        book.select(
            risk_adjusted_margin().alias("margin"),
            survival_probability().alias("staying"),
            "churn_probability",
        )
        .withColumn("discount_pct", explode(lit(list(discount_pcts))))
        .withColumn("ratio", col("staying") / (1 + col("discount_pct") / 100))
    )
    horizon_values = [
        build_struct(
            horizon_years=years,
            value=col("margin") * geometric_sum(col("ratio"), years),
        )
        for years in horizons
    ]
    totals = (
        book_by_rate.select(
            "discount_pct", "churn_probability", inline(array(*horizon_values))
        )
        .groupBy("discount_pct", "horizon_years")
        .agg(
            count("value").alias("customers"),
            or_zero(F.sum("value")).alias("total_clv"),
            safe_divide(F.sum("value"), count("value")).alias("avg_clv"),
            count_if(round_half_even("value", 2) >= TIER_LOWER_BOUNDS["Premium"]).alias(
                "premium_accounts"
            ),
            F.sum(positive_part("value") * col("churn_probability")).alias(
                "value_at_risk"
            ),
        )
    )
    param_grid = [(pct, years) for pct in discount_pcts for years in horizons]
    scenarios = create_constant_df(
        book.sparkSession, param_grid, discount_pct="int", horizon_years="int"
    )
    return scenarios.join(totals, scenarios.columns, "left").fillna(0)


def survival_correction(
    book: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Compare each customer's CLV and rank with a naive baseline that treats confidence as churn risk."""
    naive_factor = retention_factor(1 - col("prediction_confidence"), projection)
    comparison = book.filter(isnotnull("risk_adjusted_clv")).select(
        "customer_id",
        "predicted_value",
        col("risk_adjusted_clv").alias("corrected_clv"),
        round_half_even(risk_adjusted_margin() * naive_factor, 2).alias("naive_clv"),
    )
    for variant in ("corrected", "naive"):
        sort_order = [desc(f"{variant}_clv"), "customer_id"]
        comparison = with_row_number(comparison, sort_order, name=f"{variant}_rank")
    return comparison.withColumn(
        "places_gained", col("naive_rank") - col("corrected_rank")
    )


def full_customer_value(
    book: DataFrame, offers: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Multiply each customer's cross-sell opportunity by their discounted expected years of retention."""
    retention = book.select(
        "customer_id",
        "risk_adjusted_clv",
        retention_factor(survival_probability(), projection).alias("retention_factor"),
    )
    cross_sell = offers.select("customer_id", "next_best_offer", "opportunity_value")
    coverage = (
        when(isnull("opportunity_value"), "retention_only")
        .when(isnull("retention_factor"), "offers_only")
        .otherwise("both")
    )
    return retention.join(cross_sell, "customer_id", "full").select(
        "customer_id",
        coverage.alias("coverage"),
        "risk_adjusted_clv",
        "next_best_offer",
        "opportunity_value",
        "retention_factor",
        (col("opportunity_value") * col("retention_factor")).alias("full_value"),
    )
