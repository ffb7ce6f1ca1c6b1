"""Dashboard panels computed in a single aggregation pass.

Each panel is an aggregate expression over the book that returns the panel's rows as an array of
structs. Any number of panels can share one scan, globally or per group, and rolled-up ``totals``
let them be computed from pre-aggregated customer groups. The dashboard treats missing values as 0,
so those customers are still included in every mean.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)

from bookvalue.assumptions import Projection
from bookvalue.functions.numeric import (
    clip,
    finite_or_null,
    or_zero,
    positive_part,
    safe_divide,
)
from bookvalue.functions.records import build_struct
from bookvalue.operators.totals import Totals
from bookvalue.operators.valuation import is_predicted_churn

# Inclusive lower bound of each tier, highest tier first.
TIER_LOWER_BOUNDS = {
    "Premium": 4000.0,
    "Standard": 1000.0,
    "Basic": 0.0,
    "Negative": -math.inf,
}

# (comparison name, group label, filter column, filter value)
COMPARISON_GROUPS = (
    ("activity", "Active", "active_member", 1),
    ("activity", "Inactive", "active_member", 0),
    ("gender", "Male", "gender", "Male"),
    ("gender", "Female", "gender", "Female"),
)

VALUE_DRIVERS = ("balance", "products_number", "health_score", "credit_score", "tenure")


def customer_value() -> Column:
    return or_zero("risk_adjusted_clv")


def value_at_risk() -> Column:
    """Return the customer value expected to be lost to churn. Negative CLV counts as 0."""
    return positive_part("risk_adjusted_clv") * col("churn_probability")


def value_tier(value: Column) -> Column:
    return coalesce(
        *(
            when(value >= lower_bound, tier)
            for tier, lower_bound in TIER_LOWER_BOUNDS.items()
        )
    )


def compute_panel(book: DataFrame, panel: Column) -> DataFrame:
    """Evaluate one panel over the whole book and return its rows."""
    return book.agg(panel.alias("rows")).select(inline("rows"))


def headline_kpis(totals: Totals = Totals()) -> Column:
    """Aggregate customer count, CLV, predicted churn, negative-CLV accounts and value at risk."""
    customer_count = totals.count()
    total_clv = totals.money(customer_value())
    churn_count = totals.count(is_predicted_churn())
    negative_count = totals.count(customer_value() < 0)
    total_at_risk = totals.sum(value_at_risk())
    kpis = build_struct(
        customers=customer_count,
        total_clv=total_clv,
        avg_clv=safe_divide(total_clv, customer_count),
        predicted_loyal=totals.count(col("predicted_value") == 0),
        predicted_churn=churn_count,
        churn_rate=safe_divide(churn_count, customer_count),
        negative_accounts=negative_count,
        negative_share=safe_divide(negative_count, customer_count),
        value_at_risk=total_at_risk,
        value_at_risk_share=total_at_risk / greatest(total_clv, lit(1.0)),
        avg_churn_probability=totals.mean(or_zero("churn_probability")),
    )
    return array(kpis)


def value_tiers(totals: Totals = Totals()) -> Column:
    """Aggregate each tier's customer count and share of the book's positive CLV."""
    customer_tier = value_tier(customer_value())
    positive_clv = positive_part("risk_adjusted_clv")
    total_positive_clv = totals.money(positive_clv)
    rows = []
    for position, tier in enumerate(TIER_LOWER_BOUNDS, start=1):
        in_tier = customer_tier == tier
        tier_positive_clv = totals.money(when(in_tier, positive_clv))
        rows.append(
            build_struct(
                tier=tier,
                position=position,
                customers=totals.count(in_tier),
                positive_value=tier_positive_clv,
                value_share_pct=safe_divide(
                    100 * tier_positive_clv, total_positive_clv
                ),
            )
        )
    return array(*rows)


def group_comparison(totals: Totals = Totals()) -> Column:
    """Aggregate mean CLV and predicted churn rate by activity status and by gender."""
    rows = []
    for comparison, label, column, value in COMPARISON_GROUPS:
        in_group = col(column) == value
        customer_count = totals.count(in_group)
        rows.append(
            build_struct(
                comparison=comparison,
                side=label,
                customers=customer_count,
                avg_clv=safe_divide(
                    totals.money(when(in_group, customer_value())), customer_count
                ),
                churn_rate_pct=safe_divide(
                    100 * totals.count(in_group & is_predicted_churn()), customer_count
                ),
            )
        )
    return array(*rows)


def value_bridge(
    projection: Projection = Projection(), totals: Totals = Totals()
) -> Column:
    """Build the waterfall from mean revenue to mean CLV. The last step is the sum of the others."""
    net_margin, adjusted_margin = _display_margins()
    steps = {
        "Base Rev": totals.mean(or_zero("base_revenue")),
        "FTP": totals.mean(-or_zero("ftp_cost")),
        "Allocated": totals.mean(-or_zero("allocated_cost")),
        "PD Impact": totals.mean(adjusted_margin - net_margin),
        f"Retention ({projection.horizon_years}yr)": totals.mean(
            customer_value() - adjusted_margin
        ),
    }
    steps["Final CLV"] = reduce(add, steps.values())
    return array(
        *(
            build_struct(position=position, step=step, amount=amount)
            for position, (step, amount) in enumerate(steps.items(), start=1)
        )
    )


def value_drivers(totals: Totals = Totals()) -> Column:
    """Compute the Pearson correlation between CLV and each column in ``VALUE_DRIVERS``."""
    clv = customer_value()
    return array(
        *(
            build_struct(
                driver=name,
                correlation=_correlation(or_zero(finite_or_null(name)), clv, totals),
            )
            for name in VALUE_DRIVERS
        )
    )


def yearly_projection(
    projection: Projection = Projection(), totals: Totals = Totals()
) -> Column:
    """Project the total and mean discounted contribution for each year."""
    annual_factor = or_zero("survival_probability") / (1 + projection.discount_rate)
    _, contribution = _display_margins()
    rows = []
    for year in projection.years:
        contribution = contribution * annual_factor
        total = totals.sum(contribution)
        mean = safe_divide(total, totals.count())
        rows.append(
            build_struct(year_no=year, avg_contribution=mean, total_contribution=total)
        )
    return array(*rows)


def _display_margins() -> tuple[Column, Column]:
    """Return the net and risk-adjusted margins, deriving the latter if stored as null or 0."""
    net_margin = (
        or_zero("base_revenue") - or_zero("ftp_cost") - or_zero("allocated_cost")
    )
    return net_margin, coalesce(
        nullifzero("risk_adjusted_margin"), net_margin * (1 - or_zero("pd_risk"))
    )


def _correlation(x: Column, y: Column, totals: Totals) -> Column:
    """Return the Pearson correlation, or 0 if either column is constant.

    Constant columns are detected by min and max, since rounding can leave a nonzero variance.
    """
    both_vary = (totals.min(x) < totals.max(x)) & (totals.min(y) < totals.max(y))
    stddev_product = sqrt(totals.covariance(x, x)) * sqrt(totals.covariance(y, y))
    pearson = try_divide(totals.covariance(x, y), stddev_product)
    return or_zero(when(both_vary, clip(pearson, -1.0, 1.0)))
