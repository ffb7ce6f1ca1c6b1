"""Data quality checks that validate scored accounts against their documented column domains."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, isnotnull, when

from bookvalue.functions.numeric import finite_or_null, or_zero
from bookvalue.functions.records import create_constant_df, build_struct


@dataclass(frozen=True)
class ColumnDomain:
    """The allowed values of a column: an inclusive range or a list of choices."""

    column: str
    bounds: tuple[float, float] | None = None
    choices: tuple = ()

    def fault(self) -> Column:
        """Return the violation type, ``missing`` or ``out_of_domain``, or null for a valid value."""
        is_text = any(isinstance(choice, str) for choice in self.choices)
        value = col(self.column) if is_text else finite_or_null(self.column)
        is_allowed = (
            value.between(*self.bounds) if self.bounds else value.isin(*self.choices)
        )
        return when(value.isNull(), "missing").when(~is_allowed, "out_of_domain")


PREDICTION_DOMAINS = (
    ColumnDomain("credit_score", bounds=(350, 850)),
    ColumnDomain("gender", choices=("Male", "Female")),
    ColumnDomain("balance", bounds=(0, math.inf)),
    ColumnDomain("estimated_salary", bounds=(0, math.inf)),
    ColumnDomain("credit_card", choices=(0, 1)),
    ColumnDomain("active_member", choices=(0, 1)),
    ColumnDomain("churn", choices=(0, 1)),
    ColumnDomain("predicted_value", choices=(0, 1)),
    ColumnDomain("prediction_confidence", bounds=(0, 1)),
    ColumnDomain("ftp_rate", bounds=(0.2, 0.3)),
)


def find_violations(
    df: DataFrame, domains: tuple[ColumnDomain, ...] = PREDICTION_DOMAINS
) -> DataFrame:
    """Return one row per invalid value: customer id, column name, value as a string and violation type."""
    checks = [
        build_struct(
            column_name=d.column, value=col(d.column).cast("string"), fault=d.fault()
        )
        for d in domains
    ]
    return df.select("customer_id", inline(array(*checks))).filter(isnotnull("fault"))


def count_violations(
    violations: DataFrame,
    df: DataFrame,
    domains: tuple[ColumnDomain, ...] = PREDICTION_DOMAINS,
) -> DataFrame:
    """Count the :func:`find_violations` results for ``df`` per checked column, including zero counts."""
    column_names = [(domain.column,) for domain in domains]
    checked_columns = create_constant_df(
        df.sparkSession, column_names, column_name="string"
    )
    counts = violations.groupBy("column_name").agg(
        count_if(col("fault") == "missing").alias("missing"),
        count_if(col("fault") == "out_of_domain").alias("out_of_domain"),
        F.min("customer_id").alias("first_customer_id"),
    )
    return checked_columns.join(counts, "column_name", "left").select(
        "column_name",
        df.agg(count("*")).scalar().alias("row_count"),
        or_zero("missing").alias("missing"),
        or_zero("out_of_domain").alias("out_of_domain"),
        "first_customer_id",
    )
