"""Backtest call-targeting policies against actual term-deposit sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    isnotnull,
    rint,
    try_divide,
    when,
)

from bookvalue.assumptions import TERM_DEPOSIT, ProductValues
from bookvalue.functions.numeric import or_zero
from bookvalue.functions.records import create_constant_df, build_struct
from bookvalue.operators.campaign import purchase_flag
from bookvalue.operators.offers import sale_values
from bookvalue.operators.ordering import (
    full_partition_frame,
    cumulative_frame,
    with_row_number,
)

# Maps each policy to the column it ranks customers by.
POLICIES = {
    "expected_value": "ev",
    "propensity": TERM_DEPOSIT.propensity,
    "balance": "balance",
}
PERCENTS = range(10, 101, 10)


def backtest_targeting(
    scores: DataFrame, values: ProductValues = ProductValues()
) -> DataFrame:
    """Compute cumulative expected and realised value per policy and decile of customers called.

    Customers with a null balance are excluded. ``captured_pct`` is the share of total realised
    value, and ``value_lift`` is the value per call relative to random targeting. Both are null
    when the total realised value is zero.
    """
    sale_value = sale_values(values)[TERM_DEPOSIT]
    sort_keys = [
        build_struct(policy=name, key=col(column).cast("double"))
        for name, column in POLICIES.items()
    ]
    customers = (
        scores.filter(isnotnull("balance"))
        .withColumns(
            {
                "ev": col(TERM_DEPOSIT.propensity) * sale_value,
                "won": purchase_flag() * sale_value,
            }
        )
        .select(
            "customer_id",
            "ev",
            "won",
            purchase_flag().alias("buyer"),
            inline(array(*sort_keys)),
        )
    )
    order_by = [desc("key"), "customer_id"]
    ranked = with_row_number(
        customers, order_by, ["policy"], size_name="size", few_groups=True
    )
    call_limits = {pct: rint(col("size") * pct / 100) for pct in PERCENTS}
    decile_cases = (when(col("position") <= call_limits[pct], pct) for pct in PERCENTS)
    measures = {
        "calls": count("*"),
        "buyers": F.sum("buyer"),
        "expected_value": F.sum("ev"),
        "realised_value": F.sum("won"),
    }
    decile_totals = ranked.groupBy(
        "policy", coalesce(*decile_cases).alias("pct_customers")
    ).agg(*(total.alias(name) for name, total in measures.items()))

    grid_rows = [(policy, pct) for policy in POLICIES for pct in PERCENTS]
    grid = create_constant_df(
        scores.sparkSession, grid_rows, policy="string", pct_customers="int"
    )
    # Each window partition has only ten rows.
    window = Window.partitionBy("policy").orderBy("pct_customers")
    running_totals = {
        name: or_zero(F.sum(name).over(cumulative_frame(window))) for name in measures
    }
    total_calls, total_value = (
        F.sum(name).over(full_partition_frame(window))
        for name in ("calls", "realised_value")
    )
    value_per_call = try_divide(
        running_totals["realised_value"], running_totals["calls"]
    )
    return grid.join(decile_totals, grid.columns, "left").select(
        *grid.columns,
        *(total.alias(name) for name, total in running_totals.items()),
        try_divide(100 * running_totals["realised_value"], total_value).alias(
            "captured_pct"
        ),
        try_divide(value_per_call, try_divide(total_value, total_calls)).alias(
            "value_lift"
        ),
    )
