"""Apply updates for re-scored, new and closed accounts to a valued book.

For each customer, the update with the latest ``scored_at``, then the highest ``update_id``, wins
regardless of arrival order. Closed accounts therefore stay in the stored book as tombstones:
otherwise a late-arriving older update would reopen the account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from bookvalue.assumptions import Projection
from bookvalue.functions.numeric import sum_money
from bookvalue.operators.ordering import top_n_per_group
from bookvalue.operators.panels import customer_value, value_tier
from bookvalue.operators.valuation import (
    has_valid_prediction,
    get_rejected_predictions,
    with_economics,
    with_lifetime_value,
)

ABSENT = "Absent"


def _version(prefix: str = "") -> Column:
    return struct(f"{prefix}scored_at", f"{prefix}update_id")


def build_initial_book(book: DataFrame) -> DataFrame:
    """Add the change-tracking columns needed to merge updates into a valued book."""
    return book.withColumns(
        {
            "origin": lit("kept"),
            "is_closed": lit(False),
            "update_id": lit(None).cast("bigint"),
            "scored_at": lit(None).cast("timestamp"),
        }
    )


def unusable_updates(updates: DataFrame) -> DataFrame:
    """Return distinct open-account updates that lack a valid prediction, with a ``reason``."""
    return get_rejected_predictions(updates.filter(~col("is_closed"))).distinct()


def get_latest_updates(
    updates: DataFrame, projection: Projection = Projection()
) -> DataFrame:
    """Return each customer's latest valid update, with valuation columns.

    Each task selects its latest updates before the shuffle.
    """
    valid_updates = updates.filter(col("is_closed") | has_valid_prediction())
    latest_updates = top_n_per_group(
        valid_updates,
        [desc("scored_at"), desc("update_id")],
        1,
        by=["customer_id"],
        name="_place",
    )
    return with_lifetime_value(
        with_economics(latest_updates.drop("_place")), projection
    )


def compute_book_changes(
    latest_updates: DataFrame, stored_book: DataFrame
) -> DataFrame:
    """Return the rows from :func:`get_latest_updates` that are newer than the stored row.

    The result has the stored book's columns plus ``replaced``, a struct of the previous row, if any.
    """
    existing = stored_book.select(
        "customer_id", struct(*stored_book.columns).alias("replaced")
    )
    is_newer = isnull("replaced.update_id") | (_version() > _version("replaced."))
    in_initial_book = col("replaced.origin").isin("kept", "updated")
    changes = (
        latest_updates.join(existing, "customer_id", "left")
        .filter(is_newer)
        .withColumn("origin", when(in_initial_book, "updated").otherwise("inserted"))
    )
    return changes.select(*stored_book.columns, "replaced")


def tier_migration(book: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Aggregate customer count and value by tier before and after the latest updates."""
    value = customer_value()
    is_open = ~col("is_closed")
    before_df = book.select("customer_id", value.alias("before"))
    updated_df = latest_updates.select(
        "customer_id", "is_closed", when(is_open, value).alias("updated")
    )
    value_after = when(isnull("is_closed"), col("before")).otherwise(col("updated"))
    return (
        before_df.join(updated_df, "customer_id", "full")
        .withColumn("after", value_after)
        .filter(isnotnull("before") | isnotnull("after"))
        .groupBy(
            coalesce(value_tier(col("before")), lit(ABSENT)).alias("from_tier"),
            coalesce(value_tier(col("after")), lit(ABSENT)).alias("to_tier"),
        )
        .agg(
            count("*").alias("customers"),
            sum_money("before").alias("value_before"),
            sum_money("after").alias("value_after"),
        )
    )
