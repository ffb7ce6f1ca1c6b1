"""Apply propensity updates to scored customers.

For each customer and product, the update with the latest ``scored_at`` is used, with ties broken by
the highest ``update_id``. Since this is a max aggregation, duplicates, late-arriving rows and
arrival order do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, struct, when

from bookvalue.assumptions import PRODUCTS
from bookvalue.operators.joins import broadcast_if_small

# Maps each product to the column holding a customer's latest update (null if never updated).
LATEST_SCORE_COLUMNS = {product: f"latest_{product.key}" for product in PRODUCTS}
LATEST_SCORE_TYPE = (
    "struct<scored_at: timestamp, update_id: bigint, propensity: double>"
)


def _rejection_reason() -> Column:
    """Return the reason an update fails row-level validation, or null if it is valid."""
    is_known_product = col("product").isin([product.key for product in PRODUCTS])
    return (
        when(is_known_product & col("propensity").between(0, 1), None)
        .when(is_known_product, "propensity is not within 0..1")
        .otherwise("unknown product")
    )


def unusable_scores(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct updates that are invalid or match no customer, each with a ``reason``."""
    unknown_customers = (
        updates.select("customer_id")
        .distinct()
        .join(customers, "customer_id", "left_anti")
        .withColumn("reason", lit("unknown customer"))
    )
    flagged = updates.join(broadcast_if_small(unknown_customers), "customer_id", "left")
    flagged = flagged.withColumn("reason", coalesce(_rejection_reason(), "reason"))
    return flagged.filter(isnotnull("reason")).distinct()


def get_latest_scores(updates: DataFrame) -> DataFrame:
    """Aggregate valid updates into one row per customer, with the latest update for each product."""
    update = struct("scored_at", "update_id", "propensity")
    latest_per_product = [
        F.max(when(col("product") == product.key, update)).alias(name)
        for product, name in LATEST_SCORE_COLUMNS.items()
    ]
    return (
        updates.filter(_rejection_reason().isNull())
        .groupBy("customer_id")
        .agg(*latest_per_product)
    )


def initialize_score_state(scores: DataFrame) -> DataFrame:
    """Add null latest-update columns to scored customers so that updates can be merged in."""
    return scores.withColumns(
        dict.fromkeys(LATEST_SCORE_COLUMNS.values(), lit(None).cast(LATEST_SCORE_TYPE))
    )


def merge_scores(stored_scores: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Apply newer scores from :func:`get_latest_scores`, returning only the matched stored rows."""
    incoming = latest_scores.select(
        "customer_id", struct(*LATEST_SCORE_COLUMNS.values()).alias("_arriving")
    )
    merged_columns = {}
    for product, name in LATEST_SCORE_COLUMNS.items():
        latest_update = greatest(name, f"_arriving.{name}")
        merged_columns[name] = latest_update
        merged_columns[product.propensity] = coalesce(
            latest_update["propensity"], product.propensity
        )
    return (
        stored_scores.join(incoming, "customer_id")
        .withColumns(merged_columns)
        .drop("_arriving")
    )


def with_products_updated(stored_scores: DataFrame) -> DataFrame:
    """Add ``products_updated``, the number of a customer's propensities that come from an update."""
    updated_count = sum(
        isnotnull(name).cast("int") for name in LATEST_SCORE_COLUMNS.values()
    )
    return stored_scores.withColumn("products_updated", updated_count)


def compare_offers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer's offer and rank before and after the updates, with ``products_updated``."""
    previous = before.select(
        "customer_id",
        col("next_best_offer").alias("previous_offer"),
        col("opportunity_rank").alias("previous_rank"),
    )
    return after.join(previous, "customer_id").select(
        "customer_id",
        "products_updated",
        "previous_offer",
        "next_best_offer",
        "opportunity_value",
        "previous_rank",
        "opportunity_rank",
    )
