"""Distribution statistics for customer lifetime value (CLV) across a book.

Functions with a ``by`` argument compute results independently per group, such as per saved view.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    nullifzero,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
)

from bookvalue.functions.numeric import (
    to_cents,
    finite_or_null,
    sum_money,
    or_zero,
    positive_part,
    safe_divide,
)
from bookvalue.functions.records import with_pushdown_barrier, build_struct
from bookvalue.operators.distribution import (
    frequency_table,
    money_total,
    quantile,
    top_tenth_weight,
)
from bookvalue.operators.facets import ALL, FACETS
from bookvalue.operators.joins import attach_totals, broadcast_if_small
from bookvalue.operators.ordering import with_row_number, with_running_totals
from bookvalue.operators.panels import customer_value, value_at_risk
from bookvalue.operators.totals import Totals
from bookvalue.operators.valuation import is_predicted_churn
from bookvalue.sources.schemas import SEGMENT_LABELS
from bookvalue.sources.scratch import materialize

MISSING_LABEL = "(missing)"
HISTOGRAM_METRICS = ("risk_adjusted_clv", "health_score")
HISTOGRAM_BINS = 8
SCATTER_POINTS = 2000


def summarize_book(book: DataFrame) -> DataFrame:
    """Summarize the book in one row. The total, mean and exact median exclude null CLV."""
    frequencies_df = frequency_table(
        book,
        "risk_adjusted_clv",
        customers=count("*"),
        churners=count_if(is_predicted_churn()),
        rated=count("pd_risk"),
        risk=F.sum("pd_risk"),
        confidence=F.sum("prediction_confidence"),
    )
    return frequencies_df.agg(
        or_zero(F.sum("customers")).alias("customers"),
        or_zero(F.sum("weight")).alias("valued_customers"),
        money_total().alias("total_clv"),
        try_divide(money_total(), F.sum("weight")).alias("avg_clv"),
        quantile(0.5).alias("median_clv"),
        or_zero(F.sum(when(col("value") < 0, col("weight")))).alias(
            "negative_accounts"
        ),
        or_zero(F.sum("churners")).alias("predicted_churners"),
        try_divide(F.sum("risk"), F.sum("rated")).alias("avg_pd_risk"),
        try_divide(F.sum("confidence"), F.sum("customers")).alias("avg_confidence"),
    )


def segment_values(book: DataFrame) -> DataFrame:
    """Compute size and mean CLV per age group, tenure group, credit tier and product segment.

    The segment mix is reported both by customer count and, as ``mix_weight``, by absolute mean CLV.
    """
    return segments_of_groups(
        materialize(book.groupBy(*SEGMENT_LABELS).agg(*segment_measures()))
    )


def segment_measures() -> list[Column]:
    return [
        count("*").alias("customers"),
        F.sum(to_cents(customer_value())).alias("cents"),
    ]


def segments_of_groups(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`segment_values` from :func:`segment_measures` grouped by segment labels."""
    segments_df = (
        groups.unpivot(
            [*by, "customers", "cents"], list(SEGMENT_LABELS), "dimension", "segment"
        )
        .groupBy(
            *by, "dimension", coalesce("segment", lit(MISSING_LABEL)).alias("segment")
        )
        .agg(
            F.sum("customers").alias("customers"), (F.sum("cents") / 100).alias("total")
        )
    )
    book_sizes_df = groups.groupBy(*by).agg(F.sum("customers").alias("book_size"))
    avg_clv = col("total") / col("customers")
    metric_columns = {
        "customer_share": col("customers") / col("book_size"),
        "avg_clv": avg_clv,
        "mix_weight": F.abs(avg_clv),
    }
    return (
        attach_totals(segments_df, book_sizes_df, by)
        .withColumns(metric_columns)
        .drop("total", "book_size")
    )


def histogram_bin_params(
    metrics: Sequence[str] = HISTOGRAM_METRICS,
    bins: int = HISTOGRAM_BINS,
    totals: Totals = Totals(),
) -> dict[str, Column]:
    """Return aggregate expressions for each metric's lower edge and bin width."""
    bin_params = {}
    for metric in metrics:
        low = totals.min(or_zero(finite_or_null(metric)))
        high = totals.max(or_zero(finite_or_null(metric)))
        width = coalesce(nullifzero((high - low) / bins), lit(1.0))
        bin_params[f"{metric}_scale"] = build_struct(low=low, width=width)
    return bin_params


def compute_histograms(
    book: DataFrame,
    metrics: Sequence[str] = HISTOGRAM_METRICS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count customers in equal-width bins spanning each metric's range, including empty bins."""
    return count_bins(
        _with_totals(book, histogram_bin_params(metrics, bins)), (), metrics, bins
    )


def _with_totals(book: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    return attach_totals(
        book, book.agg(*(agg_expr.alias(name) for name, agg_expr in aggregates.items()))
    )


def count_bins(
    book: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = HISTOGRAM_METRICS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute histograms from rows that already have the :func:`histogram_bin_params` columns."""
    cleaned_df = book.withColumns(
        {metric: or_zero(finite_or_null(metric)) for metric in metrics}
    )
    histogram_structs = []
    for metric in metrics:
        low = col(f"{metric}_scale.low")
        width = col(f"{metric}_scale.width")
        bin_index = least(floor((col(metric) - low) / width), lit(bins - 1))
        counts = array(*(count_if(bin_index == i) for i in range(bins)))
        histogram_structs.append(
            build_struct(
                metric=metric, low=F.min(low), width=F.min(width), counts=counts
            )
        )

    lower_edge = col("low") + col("bin") * col("width")
    return (
        cleaned_df.groupBy(*by)
        .agg(array(*histogram_structs).alias("metrics"))
        .select(*by, inline("metrics"))
        .filter(isnotnull("low"))
        .select("*", posexplode("counts").alias("bin", "customers"))
        .withColumns(
            {"lower_edge": lower_edge, "upper_edge": lower_edge + col("width")}
        )
        .select(*by, "metric", "bin", "lower_edge", "upper_edge", "customers")
    )


def pareto_curve(
    book: DataFrame, by: Sequence[str] = (), points: int = 100
) -> DataFrame:
    """Compute the cumulative share of positive CLV at about ``points`` evenly spaced positions.

    Customers with equal CLV are aggregated into one row, which is then exploded into the curve
    points in its position range. ``top20_point`` flags the last point in the top 20% of customers.
    """
    frequencies_df = (
        book.select(*by, with_pushdown_barrier(each=to_cents("risk_adjusted_clv")))
        .filter(col("each") > 0)
        .groupBy(*by, "each")
        .agg(count("*").alias("customers"), F.sum("each").alias("cents"))
    )
    cumulative_df = with_running_totals(
        frequencies_df, [desc("each")], ["customers", "cents"], by
    )

    size = col("customers_total")
    last_position = col("customers_through")
    position = col("position")
    stride = greatest(floor(size / points), lit(1))
    # Point k is at position k * stride + 1; the final point is capped at the customer count.
    first_point = ceil((last_position - col("customers")) / stride)
    fractional_point = (last_position - 1) / stride
    last_point = when(last_position == size, ceil(fractional_point)).otherwise(
        floor(fractional_point)
    )
    cumulative_cents = col("cents_through") - (last_position - position) * col("each")
    return (
        cumulative_df.filter(first_point <= last_point)
        .withColumn("point", explode(sequence(first_point, last_point)))
        .withColumn("position", least(col("point") * stride + 1, size))
        .select(
            *by,
            "position",
            (100 * position / size).alias("customer_pct"),
            (100 * (cumulative_cents / col("cents_total"))).alias("cum_value_pct"),
            ((5 * position <= size) & (5 * (position + stride) > size)).alias(
                "top20_point"
            ),
        )
    )


def quadrant_thresholds(totals: Totals = Totals()) -> dict[str, Column]:
    """Return aggregate expressions for the means used as quadrant thresholds."""
    return {
        "avg_clv": try_divide(totals.money(customer_value()), totals.count()),
        "avg_churn_probability": totals.mean(or_zero("churn_probability")),
    }


def compute_quadrants(book: DataFrame) -> DataFrame:
    """Assign each customer a retention action based on CLV and churn probability.

    Values at or above the book's mean count as high.
    """
    return place_in_quadrants(_with_totals(book, quadrant_thresholds()))


def place_in_quadrants(book: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign quadrants to rows that already have the :func:`quadrant_thresholds` columns."""
    clv = customer_value().alias("clv")
    customers_df = book.select(
        *by, "customer_id", clv, "churn_probability", *quadrant_thresholds()
    )
    is_high_value = col("clv") >= col("avg_clv")
    is_high_risk = col("churn_probability") >= col("avg_churn_probability")
    action = (
        when(is_high_value & is_high_risk, "Intervene Now")
        .when(is_high_value, "Protect & Grow")
        .when(is_high_risk, "Deprioritise")
        .otherwise("Monitor")
    )
    return customers_df.withColumn("quadrant", action)


def quadrant_summary(placed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`compute_quadrants` rows into count and total CLV per non-empty quadrant."""
    return placed.groupBy(*by, "quadrant").agg(
        count("*").alias("customers"), sum_money("clv").alias("total_clv")
    )


def sample_scatter_points(book: DataFrame, size: int = SCATTER_POINTS) -> DataFrame:
    """Take a systematic sample at positions ``floor(i * (n / size))``, ordered by customer id."""
    points_df = book.select("customer_id", "churn_probability", "risk_adjusted_clv")
    return _select_sampled_rows(
        with_row_number(points_df, ["customer_id"], name="rank", size_name="customers"),
        size,
    )


def scatter_samples(
    book: DataFrame,
    per_view: Callable[[DataFrame], DataFrame],
    size: int = SCATTER_POINTS,
    stretch_length: int = 256,
) -> DataFrame:
    """Compute :func:`sample_scatter_points` for every view.

    ``per_view`` emits each row once per matching ``view_id``. The book is sorted once and split
    into chunks of ``stretch_length`` rows. Each view's counts per chunk identify the chunks that
    contain its sample points, and its customers are ranked only within those chunks.
    """
    points_df = book.select(
        *FACETS, "customer_id", "churn_probability", "risk_adjusted_clv"
    )
    ranked_df = with_row_number(points_df, ["customer_id"], name="place")
    view_rows_df = per_view(
        ranked_df.withColumn("stretch", floor(col("place") / stretch_length))
    )
    keys = ["view_id", "stretch"]
    chunk_counts_df = with_running_totals(
        view_rows_df.groupBy(keys).count(), keys[1:], ["count"], keys[:1]
    )

    start_offset = col("count_through") - col("count")
    end_offset = col("count_through")
    sampled_chunks_df = (
        chunk_counts_df.withColumnRenamed("count_total", "customers")
        .filter(
            floor((start_offset - 1) / _sampling_interval(size))
            < floor((end_offset + 1) / _sampling_interval(size))
        )
        .select(*keys, "customers", start_offset.alias("ahead"))
    )
    rank = col("ahead") + row_number().over(Window.partitionBy(keys).orderBy("place"))
    view_ranks_df = view_rows_df.join(
        broadcast_if_small(sampled_chunks_df), keys
    ).withColumn("rank", rank)
    return _select_sampled_rows(view_ranks_df, size, keys[:1])


def _sampling_interval(size: int) -> Column:
    return greatest(col("customers") / size, lit(1.0))


def _select_sampled_rows(
    ranked_df: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    position = col("rank") - 1
    step = _sampling_interval(size)
    clv = customer_value().alias("clv")
    # Only the two sample indices adjacent to position / step can map to this position.
    lower_index = floor(position / step)
    matches = [
        (index < size) & (floor(index * step) == position)
        for index in (lower_index, lower_index + 1)
    ]
    return ranked_df.filter(matches[0] | matches[1]).select(
        *by, position.alias("position"), "customer_id", "churn_probability", clv
    )


def compute_branch_concentration(book: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's CLV metrics and the share of its positive CLV in the top decile."""
    frequencies_df = frequency_table(
        book.filter(isnotnull("branch_id")),
        customer_value(),
        by=["branch_id"],
        at_risk=F.sum(value_at_risk()),
    )
    positive_clv = positive_part("value")
    metrics_df = frequencies_df.groupBy("branch_id").agg(
        F.sum("weight").alias("customers"),
        money_total().alias("total_clv"),
        quantile(0.5).alias("median_clv"),
        F.sum("at_risk").alias("value_at_risk"),
        safe_divide(
            money_total(positive_clv, top_tenth_weight()), money_total(positive_clv)
        ).alias("top_decile_share"),
    )
    enriched_df = metrics_df.join(
        branches.select("branch_id", "branch_name"), "branch_id", "left"
    )
    return enriched_df.select("branch_id", "branch_name", *metrics_df.columns[1:])


def explode_scopes(df: DataFrame, dimension: str = "product_segment") -> DataFrame:
    """Emit each row once with ``scope`` 'book', and again for its ``segment`` if not null."""
    scopes = array(
        build_struct(scope="book", segment=ALL),
        build_struct(scope=dimension, segment=col(dimension)),
    )
    return df.select("*", inline(scopes)).filter(isnotnull("segment"))


def approx_value_quantiles(
    book: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate CLV quantiles for the book and each product segment.

    The rank error is at most ``n / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated_df = (
        explode_scopes(book)
        .groupBy("scope", "segment")
        .agg(
            count("risk_adjusted_clv").alias("customers"),
            percentile_approx("risk_adjusted_clv", fractions, accuracy).alias("values"),
        )
    )
    clv_by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    quantiles_df = aggregated_df.select(
        "*", explode(clv_by_percentile).alias("pct", "clv")
    )
    return quantiles_df.select("scope", "segment", "pct", "customers", "clv")
