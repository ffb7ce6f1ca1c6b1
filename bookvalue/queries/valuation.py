"""Queries for customer lifetime value (CLV) and its inputs."""

from pyspark.sql import DataFrame, SparkSession

from bookvalue.models.risk_groups import assign_risk_groups
from bookvalue.operators import (
    account_features,
    book_updates,
    ledger,
    valuation,
    value_scenarios,
)
from bookvalue.operators.offers import with_offers
from bookvalue.operators.parsing import OPTIONAL_HEADERS
from bookvalue.plans import chains, deliveries, from_files, ingest
from bookvalue.plans import valuation as jobs
from bookvalue.sources.schemas import ECONOMICS, LIFETIME_VALUE, SEGMENT_LABELS
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import load_table, table_path


def valued_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored accounts with their CLV, without persisting the result."""
    return valuation.build_valued_book(load_table(spark, data_dir, "churn_predictions"))


def account_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return simulated revenue, costs and default risk for each raw account."""
    accounts_path = table_path(data_dir, "churn_accounts")
    enriched_df = jobs.enrich_accounts(
        spark, accounts_path, new_scratch_path(spark, "enrichment")
    )
    return enriched_df.select("customer_id", *ECONOMICS)


def clv_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the book and return each scored customer's economics, survival and five-year CLV."""
    predictions_path = table_path(data_dir, "churn_predictions")
    book = jobs.build_book(spark, predictions_path, new_scratch_path(spark, "book"))
    return book.select("customer_id", *ECONOMICS, *LIFETIME_VALUE)


def clv_yearly_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each customer's CLV into five discounted yearly cash flows."""
    return valuation.yearly_cash_flows(valued_book(spark, data_dir))


def clv_single_period_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's one-year waterfall from revenue to undiscounted value."""
    return valuation.single_period_book(valued_book(spark, data_dir))


def clv_assumption_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book's CLV under four discount rates and four horizons."""
    return value_scenarios.assumption_sensitivity(valued_book(spark, data_dir))


def survival_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of the survival correction on CLV and ranks.

    The correction treats confidence as the probability of the predicted class, not as churn risk.
    """
    return value_scenarios.survival_correction(valued_book(spark, data_dir))


def full_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cross-sell value weighted by expected retention."""
    offers_df = with_offers(load_table(spark, data_dir, "propensity_scores"))
    return value_scenarios.full_customer_value(valued_book(spark, data_dir), offers_df)


def clv_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored book after merging all monthly batches of re-scored, new and closed accounts."""
    book = deliveries.update_book(
        spark,
        table_path(data_dir, "churn_predictions"),
        table_path(data_dir, "prediction_updates"),
        new_scratch_path(spark, "book-updates"),
    )
    return book.select(
        "customer_id",
        "origin",
        "update_id",
        "churn_probability",
        "risk_adjusted_margin",
        "risk_adjusted_clv",
    )


def clv_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer and CLV migration between tiers from the initial to the latest valuation."""
    latest_updates_df = book_updates.get_latest_updates(
        load_table(spark, data_dir, "prediction_updates")
    )
    return book_updates.tier_migration(valued_book(spark, data_dir), latest_updates_df)


def ledger_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manual ledger entries into numbers, deriving survival and margin where missing."""
    return ledger.normalise_ledger(load_table(spark, data_dir, "finance_ledger"))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's modelled margin and CLV against the finance ledger."""
    return ledger.reconcile(
        valued_book(spark, data_dir), ledger_normalisation(spark, data_dir)
    )


def prediction_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw prediction line using its file's header and add a validation status."""
    lines_path = table_path(data_dir, "prediction_lines")
    parsed_df = ingest.ingest_prediction_files(
        spark, lines_path, new_scratch_path(spark, "prediction-files")
    )
    return parsed_df.drop(*OPTIONAL_HEADERS)


def prediction_files_to_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book from each customer's last valid raw prediction line, with sampled rates."""
    lines_path = table_path(data_dir, "prediction_lines")
    book = from_files.value_scorer_output(
        spark, lines_path, new_scratch_path(spark, "book-from-files")
    )
    lineage_columns = (
        "customer_id",
        "file_name",
        "line_no",
        "revenue_noise",
        "ftp_rate",
    )
    return book.select(*lineage_columns, *ECONOMICS, *LIFETIME_VALUE)


def prediction_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-domain values per column of the scored accounts."""
    predictions_path = table_path(data_dir, "churn_predictions")
    return jobs.audit_predictions(
        spark, predictions_path, new_scratch_path(spark, "audit")
    )


def churn_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineered churn features and segment labels for each account."""
    features_df = account_features.with_account_features(
        load_table(spark, data_dir, "churn_accounts")
    )
    return features_df.select(
        "customer_id", *account_features.ENGINEERED_FEATURES, *SEGMENT_LABELS
    )


def customer_health_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's health and engagement scores, standing and weakest signal."""
    return account_features.health_index(load_table(spark, data_dir, "churn_accounts"))


def churn_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample random forest churn prediction for each account."""
    accounts_path = table_path(data_dir, "churn_accounts")
    scored_df = jobs.score_churn(spark, accounts_path, new_scratch_path(spark, "churn"))
    return scored_df.select(
        "customer_id",
        "label",
        "churn_probability",
        "predicted_value",
        "prediction_confidence",
    )


def prediction_group_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scored customers into five risk groups by churn probability."""
    return assign_risk_groups(load_table(spark, data_dir, "churn_predictions"))


def churn_value_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full retention pipeline on the raw accounts and return the valued book."""
    accounts_path = table_path(data_dir, "churn_accounts")
    book = chains.run_retention(
        spark, accounts_path, new_scratch_path(spark, "retention")
    )
    return book.select(
        "customer_id",
        *ECONOMICS,
        "predicted_value",
        "prediction_confidence",
        "survival_probability",
        "risk_adjusted_margin",
        "risk_adjusted_clv",
    )
