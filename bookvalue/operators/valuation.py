"""Per-customer economics and lifetime value. All transformations are row-wise and support streaming.

Null or non-finite inputs propagate as null to dependent values; they are never clipped to a bound.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, negative, when

from bookvalue.assumptions import DEFAULT_SEED, Projection
from bookvalue.functions.draws import standard_normal, uniform
from bookvalue.functions.numeric import clip, finite_or_null, round_half_even
from bookvalue.functions.records import build_struct

# Annual revenue as fractions of balance and salary, and the minimum revenue per account.
BALANCE_YIELD = 0.04
SALARY_YIELD = 0.005
REVENUE_FLOOR = 50.0
# Standard deviation of the simulated revenue factor, and range of the simulated funding cost rate.
REVENUE_NOISE_DEVIATION = 0.1
FUNDING_RATE_RANGE = (0.20, 0.30)
# Annual cost of servicing an account.
SERVICE_COST_BASE = 100
SERVICE_COST_PER_PRODUCT = 50
SERVICE_COST_IF_ACTIVE = 25
# Default risk increases linearly as the credit score falls below the best score, clipped to a range.
BEST_CREDIT_SCORE = 850
SCORE_POINTS_PER_UNIT_RISK = 2500
DEFAULT_RISK_RANGE = (0.005, 0.25)


def simulated_rates(seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """Return simulated ``revenue_noise`` and ``ftp_rate`` columns for accounts without actuals."""
    low, high = FUNDING_RATE_RANGE
    noise = standard_normal("customer_id", seed, "revenue noise")
    return {
        "revenue_noise": 1 + REVENUE_NOISE_DEVIATION * noise,
        "ftp_rate": low + (high - low) * uniform("customer_id", seed, "funding rate"),
    }


def with_economics(accounts: DataFrame) -> DataFrame:
    """Add revenue, funding cost, service cost and default risk."""
    revenue, costs_and_risk = _economics_columns()
    return accounts.withColumn("base_revenue", revenue).withColumns(costs_and_risk)


@cache
def _economics_columns() -> tuple[Column, dict[str, Column]]:
    """Build the revenue, cost and risk expressions, cached so incremental jobs reuse them across batches."""
    revenue = BALANCE_YIELD * finite_or_null("balance") + SALARY_YIELD * finite_or_null(
        "estimated_salary"
    )
    revenue = clip(revenue * finite_or_null("revenue_noise"), REVENUE_FLOOR)
    service_cost = (
        SERVICE_COST_BASE
        + SERVICE_COST_PER_PRODUCT * finite_or_null("products_number")
        + SERVICE_COST_IF_ACTIVE * finite_or_null("active_member")
    )
    risk = (
        BEST_CREDIT_SCORE - finite_or_null("credit_score")
    ) / SCORE_POINTS_PER_UNIT_RISK
    return round_half_even(revenue, 2), {
        "ftp_cost": round_half_even(
            col("base_revenue") * finite_or_null("ftp_rate"), 2
        ),
        "allocated_cost": service_cost,
        "pd_risk": round_half_even(clip(risk, *DEFAULT_RISK_RANGE), 4),
    }


def enrich_accounts(accounts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add simulated economics to raw accounts."""
    rates = simulated_rates(seed)
    return with_economics(accounts.withColumns(rates)).drop(*rates)


def has_valid_class() -> Column:
    return col("predicted_value").isin(0, 1)


def has_valid_prediction() -> Column:
    """Check that the class is 0 or 1 and the confidence is within 0..1. May evaluate to null."""
    return has_valid_class() & col("prediction_confidence").between(0, 1)


def prediction_rejection_reason() -> Column:
    """Return the reason a prediction is invalid, or null if it is valid."""
    return (
        when(has_valid_prediction(), None)
        .when(has_valid_class(), "prediction_confidence is not within 0..1")
        .otherwise("predicted_value is not 0 or 1")
    )


def is_predicted_churn() -> Column:
    return col("predicted_value") == 1


def churn_probability() -> Column:
    """Return the one-year churn probability. The scoring tool's confidence is for the *predicted class*."""
    confidence = col("prediction_confidence")
    return when(is_predicted_churn(), confidence).otherwise(1 - confidence)


def survival_probability() -> Column:
    """Return the unrounded one-year survival probability."""
    confidence = col("prediction_confidence")
    return when(is_predicted_churn(), 1 - confidence).otherwise(confidence)


def net_margin() -> Column:
    return col("base_revenue") - col("ftp_cost") - col("allocated_cost")


def risk_adjusted_margin() -> Column:
    """Return the unrounded annual margin after expected credit losses."""
    return net_margin() * (1 - col("pd_risk"))


def geometric_sum(ratio: Column, num_terms: int) -> Column:
    """Compute ``ratio + ratio**2 + ...`` by Horner's method, which needs no special case for a ratio of 1."""
    total = ratio
    for _ in range(num_terms - 1):
        total = ratio * (1 + total)
    return total


def retention_factor(
    survival_prob: Column, projection: Projection = Projection()
) -> Column:
    """Return the discounted expected years of retention for an annual survival probability."""
    return geometric_sum(
        survival_prob / (1 + projection.discount_rate), projection.horizon_years
    )


def with_lifetime_value(
    scored_accounts: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Add survival, margin and lifetime value to accounts with economics and a prediction."""
    return scored_accounts.withColumns(_lifetime_value_columns(projection))


@cache
def _lifetime_value_columns(projection: Projection) -> dict[str, Column]:
    survival_prob = survival_probability()
    annual_margin = risk_adjusted_margin()
    return {
        "survival_probability": round_half_even(survival_prob, 4),
        "churn_probability": churn_probability(),
        "risk_adjusted_margin": round_half_even(annual_margin, 2),
        "risk_adjusted_clv": round_half_even(
            annual_margin * retention_factor(survival_prob, projection), 2
        ),
    }


def build_valued_book(
    predictions: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Build the book: all accounts with a valid prediction, plus their economics and lifetime value."""
    return with_lifetime_value(
        with_economics(predictions.filter(has_valid_prediction())), projection
    )


def get_rejected_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows that :func:`build_valued_book` filters out, each with a ``reason``."""
    return predictions.withColumn("reason", prediction_rejection_reason()).filter(
        isnotnull("reason")
    )


def yearly_cash_flows(
    book: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Split each customer's lifetime value into one discounted cash flow per year."""
    survival_prob = col("_survival")
    annual_margin = col("_margin")
    ratio = survival_prob / (1 + projection.discount_rate)
    cash_flows = [
        build_struct(
            year_no=year,
            retained_probability=F.pow(survival_prob, year),
            discounted_cash_flow=annual_margin * F.pow(ratio, year),
            cumulative_value=annual_margin * geometric_sum(ratio, year),
        )
        for year in projection.years
    ]
    unrounded = book.withColumns(
        {"_survival": survival_probability(), "_margin": risk_adjusted_margin()}
    )
    return unrounded.select("customer_id", inline(array(*cash_flows)))


def single_period_book(book: DataFrame) -> DataFrame:
    """Return each customer's one-year waterfall (costs are negative) and undiscounted one-year value."""
    return book.select(
        "customer_id",
        "base_revenue",
        negative("ftp_cost").alias("waterfall_ftp"),
        negative("allocated_cost").alias("waterfall_allocated"),
        net_margin().alias("net_operating_margin"),
        (risk_adjusted_margin() * survival_probability()).alias("single_period_clv"),
    )
