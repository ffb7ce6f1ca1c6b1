"""Join helpers: size-checked broadcasts, Bloom filters, null-safe keys and totals."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
)

from bookvalue.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BLOOM_FILTER_WORDS = 1 << 19


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their size is within ``limit_bytes``.

    Spark estimates an aggregate to be about as large as its input, and would shuffle the other
    side of the join before runtime statistics are available. Above the limit, the join falls back
    to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(rows) if size_bytes <= limit_bytes else rows


def bloom_filter_rows(rows: DataFrame, keys: DataFrame, key_hash: Column) -> DataFrame:
    """Keep the rows whose 64-bit hash may occur in ``keys``, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate is below 10%
    at five million keys and grows beyond that, so an exact join must follow.
    """
    word_index = shiftrightunsigned(key_hash, 40) % _BLOOM_FILTER_WORDS
    one = lit(1).cast("bigint")
    bit_positions = (shiftrightunsigned(key_hash, shift) % 64 for shift in (20, 26, 32))
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def attach_totals(
    rows: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``totals``, which has one row per group, to every row of that group.

    Without ``by``, ``totals`` is a single row and is attached as a scalar subquery.
    """
    if by:
        return join_null_safe(rows, broadcast_if_small(totals), by)
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return (
        rows.withColumn("_totals", totals_struct)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
