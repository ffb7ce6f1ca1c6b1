"""Parse manually entered ledger figures and reconcile them with the modelled values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullifzero,
    when,
)

from bookvalue.assumptions import Projection
from bookvalue.functions.numeric import or_zero
from bookvalue.functions.text import parse_decimal
from bookvalue.operators.valuation import (
    churn_probability,
    retention_factor,
    survival_probability,
)

LEDGER_NUMERIC_COLUMNS = (
    "predicted_value",
    "prediction_confidence",
    "survival_override",
    "booked_revenue",
    "booked_ftp",
    "booked_service_cost",
    "rated_pd",
    "margin_override",
)


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns as numbers, setting unparseable values to null.

    Missing and non-string columns are skipped.
    """
    dtypes = dict(df.dtypes)
    string_columns = [name for name in columns if dtypes.get(name) == "string"]
    return df.withColumns({name: parse_decimal(name) for name in string_columns})


def with_probabilities(
    df: DataFrame, survival_override_col: str = "survival_probability"
) -> DataFrame:
    """Add churn and survival probabilities, treating a missing class or confidence as 0.

    If ``survival_override_col`` exists, its non-null values, including 0, take precedence.
    """
    survival_override = (
        col(survival_override_col) if survival_override_col in df.columns else lit(None)
    )
    return df.fillna(0, "prediction_confidence").withColumns(
        {
            "churn_probability": churn_probability(),
            "survival_probability": coalesce(survival_override, survival_probability()),
        }
    )


def normalise_ledger(ledger: DataFrame) -> DataFrame:
    """Compute the dashboard metrics for each ledger entry. Non-numeric inputs default to 0.

    Survival and margin are derived unless finance overrides them. A survival override of 0
    is applied, but a margin override of 0 is treated as unset.
    """
    parsed = coerce_numbers(ledger, LEDGER_NUMERIC_COLUMNS)
    entries = with_probabilities(parsed, "survival_override").withColumns(
        {
            "revenue": or_zero("booked_revenue"),
            "funding_cost": or_zero("booked_ftp"),
            "service_cost": or_zero("booked_service_cost"),
            "pd_risk": or_zero("rated_pd"),
        }
    )
    net_margin = col("revenue") - col("funding_cost") - col("service_cost")
    adjusted_margin = coalesce(
        nullifzero("margin_override"), net_margin * (1 - col("pd_risk"))
    )
    return entries.select(
        "entry_id",
        "customer_id",
        "revenue",
        "funding_cost",
        "service_cost",
        "pd_risk",
        "churn_probability",
        "survival_probability",
        net_margin.alias("net_operating_margin"),
        adjusted_margin.alias("risk_adjusted_margin"),
    )


def reconcile(
    book: DataFrame, entries: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Compare each customer's modelled margin and CLV with their latest normalised ledger entry."""
    latest_survival = max_by("survival_probability", "entry_id")
    latest_margin = max_by("risk_adjusted_margin", "entry_id")
    ledger_df = (
        entries.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("entry_id").alias("entry_id"),
            latest_margin.alias("ledger_margin"),
            (latest_margin * retention_factor(latest_survival, projection)).alias(
                "ledger_clv"
            ),
        )
    )
    model_df = book.select(
        "customer_id",
        lit(True).alias("modelled"),
        col("risk_adjusted_margin").alias("model_margin"),
        col("risk_adjusted_clv").alias("model_clv"),
    )
    coverage = (
        when(isnull("modelled"), "ledger_only")
        .when(isnull("entry_id"), "model_only")
        .otherwise("both")
    )
    return model_df.join(ledger_df, "customer_id", "full").select(
        "customer_id",
        coverage.alias("coverage"),
        "entry_id",
        "model_margin",
        "ledger_margin",
        (col("ledger_margin") - col("model_margin")).alias("margin_gap"),
        "model_clv",
        "ledger_clv",
    )
