"""Ranking and calibration metrics for scores with known outcomes.

The input is labelled scores: a ``score``, a 0/1 ``label``, and the grouping columns. Most metrics
derive from :func:`cumulative_score_counts`, which has one row per group and distinct score.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    log,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from bookvalue.assumptions import PRODUCTS
from bookvalue.functions.numeric import or_zero, round_half_even
from bookvalue.functions.periods import period_start
from bookvalue.functions.records import create_constant_df, build_struct
from bookvalue.functions.text import yes_flag
from bookvalue.operators.facets import ALL
from bookvalue.operators.ordering import (
    full_partition_frame,
    with_row_number,
    with_running_totals,
)
from bookvalue.operators.portfolio import explode_scopes
from bookvalue.operators.valuation import churn_probability, has_valid_prediction
from bookvalue.sources.scratch import materialize

DECILES = range(1, 11)
SCORE_BINS = 10

# Confusion matrix cells as (predicted class, actual class).
CONFUSION_CELLS = {
    "true_churn": (1, 1),
    "false_churn": (1, 0),
    "missed_churn": (0, 1),
    "true_stay": (0, 0),
}


class Evaluation(NamedTuple):
    """Ten rows of decile gains and one row of metrics per product."""

    gains: DataFrame
    metrics: DataFrame


def unpivot_scores(scores: DataFrame) -> DataFrame:
    """Unpivot to one row per customer and ``product``, with its ``score`` and outcome ``label``."""
    product_structs = [
        build_struct(product=p.key, score=col(p.propensity), label=yes_flag(p.outcome))
        for p in PRODUCTS
    ]
    return scores.select("*", inline(array(*product_structs)))


def score_counts(
    labelled_scores: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``customers`` and ``positives`` per group and distinct score."""
    return labelled_scores.groupBy(*by, "score").agg(
        F.count("*").alias("customers"), F.sum("label").alias("positives"), *extra_aggs
    )


def cumulative_score_counts(
    labelled_scores: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return :func:`score_counts` with running totals in descending score order."""
    counts = score_counts(labelled_scores, by, *extra_aggs)
    return with_running_totals(counts, [desc("score")], ["customers", "positives"], by)


def auc() -> Column:
    """Aggregate :func:`cumulative_score_counts` into the exact AUC.

    Ties count as half. The result is null unless both classes are present.
    """
    negatives = col("customers") - col("positives")
    positives_above = col("positives_through") - col("positives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum(negatives)
    return try_divide(F.sum(negatives * positives_above), pair_count)


def brier() -> Column:
    """Aggregate score counts into the Brier score, the mean squared error of score vs. label."""
    score = col("score")
    positives = col("positives")
    squared_errors = positives * F.pow(1 - score, 2) + (
        col("customers") - positives
    ) * F.pow(score, 2)
    return try_divide(F.sum(squared_errors), F.sum("customers"))


def compute_ranking_metrics(
    labelled_scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute customer and positive counts, exact AUC and Brier score per group."""
    return (
        cumulative_score_counts(labelled_scores, by)
        .groupBy(*by)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("positives").alias("positives"),
            auc().alias("auc"),
            brier().alias("brier"),
        )
    )


def evaluate(labelled_scores: DataFrame, key: str) -> Evaluation:
    """Compute decile gains and metrics per product, breaking score ties by ``key``."""
    spark = labelled_scores.sparkSession
    cumulative_counts = materialize(
        cumulative_score_counts(labelled_scores, ["product"])
    )
    boundary_counts = _positives_at_decile_boundaries(
        labelled_scores, cumulative_counts, key
    )
    grid_rows = [(product.key, decile) for product in PRODUCTS for decile in DECILES]
    deciles = create_constant_df(spark, grid_rows, product="string", decile="int")
    gains = materialize(
        _compute_gains(deciles.join(boundary_counts, deciles.columns, "left").fillna(0))
    )

    base_rate = try_divide(F.sum("positives"), F.sum("customers"))
    overall_metrics = cumulative_counts.groupBy("product").agg(
        round_half_even(100 * base_rate, 1).alias("base_rate_pct"),
        round_half_even(auc(), 3).alias("auc"),
        round_half_even(brier(), 4).alias("brier"),
    )
    top_decile = gains.filter(col("decile") == 1).select(
        "product",
        col("lift").alias("top_decile_lift"),
        col("cum_capture_pct").alias("top_decile_capture_pct"),
    )
    targets = [(product.key, product.outcome) for product in PRODUCTS]
    products = create_constant_df(spark, targets, product="string", target_col="string")
    metrics = products.join(overall_metrics, "product", "left").join(
        top_decile, "product", "left"
    )
    return Evaluation(gains, metrics)


def _positives_at_decile_boundaries(
    labelled_scores: DataFrame, cumulative_counts: DataFrame, key: str
) -> DataFrame:
    """Return cumulative customers ``called`` and positives ``reached`` per product and decile.

    The cumulative counts are sufficient except where a decile boundary splits customers with tied
    scores. Only those ties are ranked row by row.
    """
    running_count = col("customers_through")
    total_count = col("customers_total")

    def boundary_rank(decile: Column) -> Column:
        return rint(total_count * decile / 10).cast("bigint")

    def contains_boundary(decile: Column) -> Column:
        return boundary_rank(decile).between(
            running_count - col("customers") + 1, running_count
        )

    # Each decile boundary falls on one distinct score, so this has ten rows per product.
    boundaries = materialize(
        cumulative_counts.withColumn(
            "decile", explode(F.filter(lit(list(DECILES)), contains_boundary))
        )
        .withColumn("called", boundary_rank(col("decile")))
        .withColumn("ties_called", col("customers") - (running_count - col("called")))
    )
    join_keys = ["product", "score"]
    tied_boundaries = broadcast(
        boundaries.filter(col("ties_called") < col("customers"))
    )
    ties = labelled_scores.select(*join_keys, key, "label").join(
        tied_boundaries, join_keys, "left_semi"
    )
    excluded_positives = (
        with_row_number(ties, [key], by=join_keys, few_groups=True)
        .join(tied_boundaries, join_keys)
        .filter(col("position") > col("ties_called"))
        .groupBy("product", "decile")
        .agg(F.sum("label").alias("left_out"))
    )
    positives_reached = col("positives_through") - or_zero("left_out")
    return boundaries.join(excluded_positives, ["product", "decile"], "left").select(
        "product", "decile", "called", positives_reached.alias("reached")
    )


def _compute_gains(boundary_counts: DataFrame) -> DataFrame:
    window = Window.partitionBy("product").orderBy("decile")
    customers = col("called") - lag("called", 1, 0).over(window)
    positives = col("reached") - lag("reached", 1, 0).over(window)
    total_positives = F.max("reached").over(full_partition_frame(window))
    base_rate = try_divide(
        total_positives, F.max("called").over(full_partition_frame(window))
    )
    response_rate = try_divide(positives, customers)
    return boundary_counts.select(
        "product",
        "decile",
        (10 * col("decile")).alias("pct_customers"),
        customers.alias("customers"),
        positives.alias("positives"),
        round_half_even(try_divide(100 * col("reached"), total_positives), 1).alias(
            "cum_capture_pct"
        ),
        round_half_even(100 * response_rate, 1).alias("decile_response_rate"),
        round_half_even(try_divide(response_rate, base_rate), 2).alias("lift"),
    )


def gains_curves(gains: DataFrame) -> DataFrame:
    """Collect each product's decile gains into arrays. The cumulative curve starts at (0, 0)."""
    decile_struct = struct(
        "decile", "pct_customers", "cum_capture_pct", "decile_response_rate", "lift"
    )
    collected = gains.groupBy("product").agg(
        sort_array(collect_list(decile_struct)).alias("rows")
    )
    return collected.select(
        "product",
        array_prepend("rows.pct_customers", 0).alias("pct_customers"),
        array_prepend("rows.cum_capture_pct", 0.0).alias("cum_capture"),
        col("rows.decile_response_rate").alias("decile_response"),
        col("rows.lift").alias("lift"),
    )


def calls_for_capture(
    labelled_scores: DataFrame, target_pcts: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Find the score threshold and call count needed to capture each target share of buyers."""
    calls = col("customers_through")
    buyers_reached = col("positives_through")
    total_customers = col("customers_total")
    total_buyers = col("positives_total")
    scaled_target = col("target_pct") * total_buyers
    crosses_target = (100 * (buyers_reached - col("positives")) < scaled_target) & (
        scaled_target <= 100 * buyers_reached
    )
    return (
        cumulative_score_counts(labelled_scores, ["product"])
        .withColumn("target_pct", explode(lit(list(target_pcts))))
        .filter(crosses_target)
        .select(
            "product",
            "target_pct",
            col("score").alias("threshold"),
            calls.alias("calls"),
            buyers_reached.alias("buyers_reached"),
            (100 * calls / total_customers).alias("called_pct"),
            ((buyers_reached / calls) / (total_buyers / total_customers)).alias("lift"),
        )
    )


def _score_bin() -> Column:
    return least(floor(col("score") * SCORE_BINS), lit(SCORE_BINS - 1)).cast("int")


def calibration_table(labelled_scores: DataFrame) -> DataFrame:
    """Compare predicted and actual rates per score bin, and check the actual rate is monotonic."""
    bins = labelled_scores.groupBy("product", _score_bin().alias("bin")).agg(
        F.count("*").alias("customers"),
        F.sum("score").alias("expected"),
        F.sum("label").alias("positives"),
    )
    window = Window.partitionBy("product").orderBy("bin")
    total_customers, total_expected, total_positives = (
        F.sum(name).over(full_partition_frame(window))
        for name in ("customers", "expected", "positives")
    )
    actual_rate = col("positives") / col("customers")
    return bins.select(
        "product",
        "bin",
        "customers",
        (col("expected") / col("customers")).alias("mean_score"),
        actual_rate.alias("actual_rate"),
        (actual_rate >= lag(actual_rate, 1, 0.0).over(window)).alias("rising"),
        (total_expected / total_customers).alias("overall_mean_score"),
        (total_positives / total_customers).alias("overall_rate"),
    )


def compute_drift_metrics(labelled_scores: DataFrame, baseline_end: date) -> DataFrame:
    """Compute monthly calibration, Brier score and population stability index (PSI).

    PSI compares each month's score distribution with that of all months starting before
    ``baseline_end``. Additive smoothing of 0.5 per bin avoids zero proportions.
    """
    score_bin = _score_bin()
    bin_counts = array(
        *(count_if(score_bin == bin_index) for bin_index in range(SCORE_BINS))
    )
    monthly_stats = (
        labelled_scores.filter(isnotnull("contacted_at"))
        .groupBy("product", period_start("contacted_at", "month").alias("month_start"))
        .agg(
            F.count("*").alias("customers"),
            avg("score").alias("mean_score"),
            avg("label").alias("actual_rate"),
            avg(F.pow(col("score") - col("label"), 2)).alias("brier"),
            bin_counts.alias("own"),
        )
    )
    baseline_month_counts = when(col("month_start") < lit(baseline_end), col("own"))
    window = Window.partitionBy("product")
    baseline_counts = array(
        *(
            or_zero(F.sum(get(baseline_month_counts, bin_index)).over(window))
            for bin_index in range(SCORE_BINS)
        )
    )

    def smoothed_proportions(counts_col: str) -> Column:
        smoothed_total = _array_sum(col(counts_col)) + SCORE_BINS / 2
        return transform(counts_col, lambda count: (count + 0.5) / smoothed_total)

    psi_terms = zip_with(
        smoothed_proportions("own"),
        smoothed_proportions("baseline"),
        lambda a, b: (a - b) * log(a / b),
    )
    drift_metrics = monthly_stats.withColumn("baseline", baseline_counts).withColumn(
        "psi", _array_sum(psi_terms)
    )
    return drift_metrics.drop("own", "baseline")


def _array_sum(array_col: Column) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def churn_prediction_quality(predictions: DataFrame) -> DataFrame:
    """Compute the churn confusion matrix, AUC and Brier score, overall and per segment."""
    valid_predictions = predictions.filter(
        has_valid_prediction() & col("churn").isin(0, 1)
    )
    labelled_scores = explode_scopes(
        valid_predictions.withColumns(
            {"score": churn_probability(), "label": col("churn")}
        )
    )
    confusion_counts = [
        count_if(
            (col("predicted_value") == predicted) & (col("churn") == actual)
        ).alias(name)
        for name, (predicted, actual) in CONFUSION_CELLS.items()
    ]
    group_keys = ["scope", "segment"]
    metrics = (
        cumulative_score_counts(labelled_scores, group_keys, *confusion_counts)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in CONFUSION_CELLS),
            auc().alias("auc"),
            brier().alias("brier"),
        )
    )
    book_scope = create_constant_df(
        valid_predictions.sparkSession,
        [("book", ALL)],
        scope="string",
        segment="string",
    )
    return book_scope.join(metrics, group_keys, "full").fillna(0, list(CONFUSION_CELLS))
