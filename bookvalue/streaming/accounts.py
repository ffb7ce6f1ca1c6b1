"""Streaming jobs that process re-scored, new and closed accounts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from bookvalue.assumptions import Projection
from bookvalue.functions.numeric import sum_money
from bookvalue.operators import valuation
from bookvalue.operators.book_updates import compute_book_changes, get_latest_updates
from bookvalue.operators.customer_lists import (
    HIGH_CHURN_THRESHOLD,
    HIGH_VALUE_THRESHOLD,
)
from bookvalue.operators.panels import customer_value, value_at_risk
from bookvalue.operators.portfolio import MISSING_LABEL
from bookvalue.plans.deliveries import open_book_table
from bookvalue.plans.inputs import read_predictions
from bookvalue.session import run_concurrently
from bookvalue.sources.batch_tables import HistoryTable, KeyedTable
from bookvalue.sources.schemas import (
    ECONOMICS,
    LIFETIME_VALUE,
    PREDICTION_UPDATES,
    Schema,
    subset,
)
from bookvalue.streaming.feed import FileFeed

_UPDATE_KEY_SCHEMA = subset(PREDICTION_UPDATES, "update_id", "customer_id", "scored_at")
_VALUATIONS_SCHEMA = {**_UPDATE_KEY_SCHEMA, **ECONOMICS, **LIFETIME_VALUE}
_REJECTED_UPDATES_SCHEMA = {**PREDICTION_UPDATES, "reason": "string"}

_TIER_KPIS_SCHEMA = {
    "credit_tier": "string",
    "customers": "bigint",
    "total_clv": "double",
    "predicted_churn": "bigint",
    "negative_accounts": "bigint",
    "value_at_risk": "double",
}
_BUCKET_KPIS_SCHEMA = {"bucket": "int", **_TIER_KPIS_SCHEMA}

_WATCHLIST_SCHEMA = {"customer_id": "string", "book_clv": "double"}
_WARNINGS_SCHEMA = {**_UPDATE_KEY_SCHEMA, "churn_probability": "double"}
_ALERTS_SCHEMA = {
    **_WATCHLIST_SCHEMA,
    "first_warned_at": "timestamp",
    "first_update_id": "bigint",
    "churn_probability": "double",
    "warnings": "bigint",
    "raised_in_batch": "bigint",
}


def _open_update_history(
    spark: SparkSession, path: str, schema: Schema
) -> HistoryTable:
    return HistoryTable(spark, path, schema, key="update_id", time="scored_at")


def value_updates(
    spark: SparkSession,
    feed: FileFeed,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Value incoming re-scored accounts and append each result to ``valuations`` exactly once.

    Open accounts without a valid prediction are written to ``quarantine``.
    """
    valuations_table = _open_update_history(
        spark, f"{output}/valuations", _VALUATIONS_SCHEMA
    )
    quarantine_table = _open_update_history(
        spark, f"{output}/quarantine", _REJECTED_UPDATES_SCHEMA
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        def append_new_records(table: HistoryTable, df: DataFrame) -> None:
            table.append(
                batch_number,
                table.unseen(df.select(table.columns), before=batch_number),
            )

        write_tasks = [
            partial(
                append_new_records,
                valuations_table,
                valuation.build_valued_book(batch_df, projection),
            ),
            partial(
                append_new_records,
                quarantine_table,
                valuation.get_rejected_predictions(batch_df),
            ),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)

    feed.run(
        feed.read(spark, PREDICTION_UPDATES).filter(~col("is_closed")),
        output,
        process_batch,
    )
    return valuations_table.read()


def track_portfolio(
    spark: SparkSession,
    predictions: str,
    feed: FileFeed,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Maintain ``tier_figures``, the KPIs for each credit tier.

    ``book`` holds the latest record for each customer, and ``bucket_figures`` holds the partial
    aggregates for each of its buckets. Each batch re-aggregates the buckets it changed, so a
    superseded value leaves no floating-point error behind, however large it was. Every batch
    publishes the KPIs for all tiers.
    """
    book_table = open_book_table(spark, predictions, output, projection)
    key_columns = ["bucket", "credit_tier"]
    bucket_kpis_table = KeyedTable(
        spark, f"{output}/bucket_figures", _BUCKET_KPIS_SCHEMA, key_columns, buckets=1
    )
    tier_kpis_table = KeyedTable(
        spark, f"{output}/tier_figures", _TIER_KPIS_SCHEMA, key_columns[1:], buckets=1
    )

    def publish_kpis(batch_number: int) -> None:
        changed_buckets = book_table.buckets_written_by(batch_number)
        accounts_df = book_table.read(
            before=batch_number + 1, buckets=changed_buckets
        ).withColumn("bucket", book_table.bucket)
        unchanged_df = bucket_kpis_table.read(before=batch_number).filter(
            ~col("bucket").isin(changed_buckets)
        )
        bucket_kpis_table.replace(
            batch_number, unchanged_df.unionByName(_aggregate_bucket_kpis(accounts_df))
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in _TIER_KPIS_SCHEMA
            if name not in key_columns
        ]
        tier_kpis_table.replace(
            batch_number,
            bucket_kpis_table.read(before=batch_number + 1)
            .groupBy("credit_tier")
            .agg(*sum_exprs),
        )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        existing_df = book_table.lookup(batch_df, before=batch_number)
        book_table.upsert(
            batch_number,
            compute_book_changes(get_latest_updates(batch_df, projection), existing_df),
        )
        publish_kpis(batch_number)

    publish_kpis(0)
    feed.run(feed.read(spark, PREDICTION_UPDATES), output, process_batch)
    return tier_kpis_table.read()


def _aggregate_bucket_kpis(accounts_df: DataFrame) -> DataFrame:
    tier = coalesce("credit_tier", lit(MISSING_LABEL)).alias("credit_tier")
    return (
        accounts_df.filter(~col("is_closed"))
        .groupBy("bucket", tier)
        .agg(
            count("*").alias("customers"),
            sum_money(customer_value()).alias("total_clv"),
            count_if(valuation.is_predicted_churn()).alias("predicted_churn"),
            count_if(customer_value() < 0).alias("negative_accounts"),
            F.sum(value_at_risk()).alias("value_at_risk"),
        )
    )


def raise_retention_alerts(
    spark: SparkSession,
    predictions: str,
    feed: FileFeed,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Maintain ``alerts`` for high-value, previously low-risk customers now likely to churn.

    Each customer gets one alert, regardless of how many warnings follow. Its ``raised_in_batch``
    never changes, so a downstream consumer can notify the retention team exactly once per alert.
    """
    churn_probability = col("churn_probability")
    watchlist_table = KeyedTable(
        spark, f"{output}/watched", _WATCHLIST_SCHEMA, key=["customer_id"]
    )
    if not watchlist_table.batches.numbers():
        book_df = valuation.build_valued_book(
            read_predictions(spark, predictions), projection
        )
        watchlist_df = book_df.filter(
            (customer_value() >= HIGH_VALUE_THRESHOLD)
            & (churn_probability < HIGH_CHURN_THRESHOLD)
        )
        watchlist_table.upsert(
            0, watchlist_df.withColumnRenamed("risk_adjusted_clv", "book_clv")
        )
    warnings_table = _open_update_history(spark, f"{output}/warnings", _WARNINGS_SCHEMA)
    alerts_table = KeyedTable(
        spark, f"{output}/alerts", _ALERTS_SCHEMA, key=["customer_id"]
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        warnings_table.append(
            batch_number, warnings_table.unseen(batch_df, before=batch_number)
        )
        new_warnings_df = warnings_table.added_by(batch_number).select(
            "customer_id",
            col("scored_at").alias("first_warned_at"),
            col("update_id").alias("first_update_id"),
            "churn_probability",
            lit(1).alias("warnings"),
            col("batch").alias("raised_in_batch"),
        )
        new_alerts_df = _merge_alerts(new_warnings_df, ["customer_id"]).join(
            watchlist_table.lookup(new_warnings_df), "customer_id"
        )
        combined_df = new_alerts_df.select(*_ALERTS_SCHEMA).unionByName(
            alerts_table.lookup(new_warnings_df, before=batch_number)
        )
        alerts_table.upsert(
            batch_number, _merge_alerts(combined_df, list(_WATCHLIST_SCHEMA))
        )

    high_risk_df = (
        feed.read(spark, PREDICTION_UPDATES)
        .filter(~col("is_closed") & valuation.has_valid_prediction())
        .withColumn("churn_probability", valuation.churn_probability())
        .filter(churn_probability >= HIGH_CHURN_THRESHOLD)
    )
    feed.run(high_risk_df.select(*_WARNINGS_SCHEMA), output, process_batch)
    return alerts_table.read()


def _merge_alerts(alerts_df: DataFrame, group_columns: list[str]) -> DataFrame:
    earliest_warning = F.min(
        struct("first_warned_at", "first_update_id", "churn_probability")
    )
    merged_df = alerts_df.groupBy(group_columns).agg(
        earliest_warning.alias("earliest"),
        F.sum("warnings").alias("warnings"),
        F.min("raised_in_batch").alias("raised_in_batch"),
    )
    return merged_df.select(*group_columns, "earliest.*", "warnings", "raised_in_batch")
