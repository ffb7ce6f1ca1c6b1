"""Queries that backfill a streaming job from a stored event log and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bookvalue.assumptions import TERM_DEPOSIT
from bookvalue.plans.training import train_models
from bookvalue.queries.modelling import GO_LIVE
from bookvalue.session import run_concurrently
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import table_path
from bookvalue.streaming import accounts, cross_sell
from bookvalue.streaming.feed import FileFeed, replay_log


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> FileFeed:
    return replay_log(spark, table_path(data_dir, table))


def stream_clv_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation history, with one row per valid update to an open account."""
    feed = _replay_table(spark, data_dir, "prediction_updates")
    return accounts.value_updates(
        spark, feed, new_scratch_path(spark, "valuations")
    ).select(
        "update_id",
        "customer_id",
        "scored_at",
        "churn_probability",
        "risk_adjusted_margin",
        "risk_adjusted_clv",
    )


def stream_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline KPIs per credit tier after all account re-scorings, openings and closures."""
    predictions_path = table_path(data_dir, "churn_predictions")
    feed = _replay_table(spark, data_dir, "prediction_updates")
    return accounts.track_portfolio(
        spark, predictions_path, feed, new_scratch_path(spark, "portfolio")
    )


def stream_retention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for high-value, previously low-risk customers re-scored as likely to churn."""
    predictions_path = table_path(data_dir, "churn_predictions")
    feed = _replay_table(spark, data_dir, "prediction_updates")
    output = new_scratch_path(spark, "alerts")
    alerts_df = accounts.raise_retention_alerts(spark, predictions_path, feed, output)
    return alerts_df.drop("first_update_id", "raised_in_batch")


def stream_offer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current next best offer for each customer with a propensity update."""
    scores_path = table_path(data_dir, "propensity_scores")
    feed = _replay_table(spark, data_dir, "propensity_updates")
    return cross_sell.refresh_offers(
        spark, scores_path, feed, new_scratch_path(spark, "offers")
    )


def stream_campaign_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly contacts, sales, uptake and talk time per branch."""
    feed = _replay_table(spark, data_dir, "campaign_contacts")
    return cross_sell.track_uptake(
        spark, feed, new_scratch_path(spark, "uptake")
    ).select(
        "branch_id", "week_start", "contacts", "buyers", "uptake_rate", "talk_seconds"
    )


def stream_propensity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and price the term-deposit offer for each contact since go-live using a saved model."""
    contacts_path = table_path(data_dir, "campaign_contacts")
    models_path = new_scratch_path(spark, "models")
    train = partial(
        train_models, spark, contacts_path, models_path, GO_LIVE, [TERM_DEPOSIT.key]
    )
    _, feed = run_concurrently(
        spark, [train, partial(_replay_table, spark, data_dir, "campaign_contacts")]
    )
    priced_df = cross_sell.score_arrivals(
        spark, models_path, feed, new_scratch_path(spark, "priced"), GO_LIVE
    )
    return priced_df.select(
        "contact_id", "propensity", "product_value", "expected_value"
    )
