"""Exact row numbers and running totals that scale to large or skewed groups.

A plain window sorts each group in a single task. Here rows are range-partitioned on both the group
and sort keys, so a large group, or a run of tied values, spreads over many partitions. Each
partition is processed independently and then offset by the totals of the preceding partitions.
Range boundaries are sampled, so the partitioned data is checkpointed to ensure that every consumer
and every retried task sees the same partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
)

from bookvalue.functions.numeric import ColumnOrName, as_column, or_zero
from bookvalue.operators.joins import broadcast_if_small, join_null_safe
from bookvalue.sources.scratch import materialize

_SLICE = "_slice"


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_partition_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    size_name: str | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties.

    ``size_name`` names an optional column for the group size. The rows are shuffled once.
    Set ``few_groups`` when the number of groups is fixed, such as products, to skip the broadcast
    size check.
    """
    keys = [*by, *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {_SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_count = or_zero(F.sum("_rows").over(preceding_rows_frame(group_window)))
    offsets_df = (
        partitioned_df.groupBy(_SLICE, *by)
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            _SLICE,
            *by,
            (preceding_count + 1 - col("_first")).alias("_shift"),
            F.sum("_rows")
            .over(full_partition_frame(group_window))
            .alias(size_name or "_size"),
        )
    )
    # The offsets table has fewer rows than the partition count plus the group count.
    offsets_df = (
        broadcast(offsets_df)
        if few_groups or not by
        else broadcast_if_small(offsets_df)
    )
    return (
        join_null_safe(partitioned_df, offsets_df, [_SLICE, *by])
        .withColumn(name, col("_serial") + col("_shift"))
        .drop(_SLICE, "_serial", "_shift", "_size")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals of non-null measures. ``order_by`` must not produce ties within a group.

    Adds ``<measure>_through``, the sum up to and including the row, and ``<measure>_total``, the
    sum over its group.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    local_window = Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    carry_columns, total_columns = {}, {}
    for measure in measures:
        measure_sum = F.sum(measure)
        offset_col = f"_{measure}_ahead"
        group_total_col = f"_{measure}_whole"
        carry_columns[offset_col] = measure_sum.over(preceding_rows_frame(group_window))
        carry_columns[group_total_col] = measure_sum.over(
            full_partition_frame(group_window)
        )
        total_columns[f"{measure}_through"] = or_zero(offset_col) + measure_sum.over(
            cumulative_frame(local_window)
        )
        total_columns[f"{measure}_total"] = coalesce(
            group_total_col, measure_sum.over(full_partition_frame(local_window))
        )

    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    spanning_groups_df = (
        partitioned_df.groupBy(_SLICE, *by)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumns(
            {
                **carry_columns,
                "_slices": count("*").over(full_partition_frame(group_window)),
            }
        )
        .filter(col("_slices") > 1)
        .select(_SLICE, *by, *carry_columns)
    )
    # Repartition by id, as the window's hash partitioning would send several ranges to one task.
    repartitioned_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), col(_SLICE)
    )
    joined_df = join_null_safe(
        repartitioned_df, broadcast(spanning_groups_df), [_SLICE, *by], "left"
    )
    return joined_df.withColumns(total_columns).drop(_SLICE, *carry_columns)


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    n: int,
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Each task limits its rows to ``n`` per group before the shuffle. For grouped input, Spark only
    does this for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(name, position).filter(col(name) <= n)


def log_bucket(amount: ColumnOrName, step: float = 0.01) -> Column:
    """Map an amount to an order-preserving log-scale bucket, each about ``step`` wider than the last.

    Cardinality is low: at 1%, all 32-bit integers map to 4,300 buckets and all doubles to 142,000.
    """
    value = as_column(amount).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) / step)


def find_cutoff_buckets(
    df: DataFrame, amount_col: str, quota_col: str, by: Sequence[str]
) -> DataFrame:
    """Find the bucket holding each group's ``quota_col``-th largest amount without sorting rows.

    Only groups with more rows than their quota are returned. ``cutoff_class`` is the
    :func:`log_bucket` in which the quota is reached, and ``places_left`` is the quota remaining
    after all higher buckets.
    """
    bucket_counts_df = df.groupBy(
        *by, quota_col, log_bucket(amount_col).alias("cutoff_class")
    ).count()
    desc_window = Window.partitionBy(*by).orderBy(desc("cutoff_class"))
    remaining_quota_df = bucket_counts_df.withColumns(
        {
            "places_left": col(quota_col)
            - or_zero(F.sum("count").over(preceding_rows_frame(desc_window))),
            "crowded": F.sum("count").over(full_partition_frame(desc_window))
            > col(quota_col),
        }
    )
    is_cutoff = col("crowded") & col("places_left").between(1, col("count"))
    return remaining_quota_df.filter(is_cutoff).select(
        *by, "cutoff_class", "places_left"
    )
