"""Jobs that enrich, audit, score and value accounts. Reruns overwrite previous output."""

import logging
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookvalue.assumptions import DEFAULT_SEED, Projection
from bookvalue.models.churn import ForestSettings, predict_churn
from bookvalue.operators import audit, valuation
from bookvalue.operators.account_features import (
    with_account_features,
    with_health_score,
)
from bookvalue.operators.portfolio import summarize_book
from bookvalue.plans.inputs import read_predictions
from bookvalue.session import run_concurrently
from bookvalue.sources.documents import write_document
from bookvalue.sources.schemas import ACCOUNTS, ECONOMICS, PREDICTIONS, subset
from bookvalue.sources.tables import read_table, write_csv, write_table

_LOG = logging.getLogger(__name__)

CHURN_PREDICTIONS_TABLE = "predictions.parquet"
BOOK_TABLE = "book.parquet"


def enrich_accounts(
    spark: SparkSession, accounts: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add simulated revenue, funding cost, service cost and default risk to raw accounts.

    Writes ``enriched_accounts.csv``, preserving all input columns.
    """
    enriched_df = valuation.enrich_accounts(read_table(spark, accounts, ACCOUNTS), seed)
    path = f"{output}/enriched_accounts.csv"
    write_csv(enriched_df, path)
    return read_table(spark, path, ACCOUNTS | ECONOMICS)


def score_churn(
    spark: SparkSession,
    accounts: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the churn classifier and predict a class and confidence for each account.

    Writes ``predictions.parquet``, with the account columns, features, segments and health score.
    """
    features_df = with_health_score(
        with_account_features(read_table(spark, accounts, ACCOUNTS))
    )
    return write_table(
        predict_churn(features_df, settings), f"{output}/{CHURN_PREDICTIONS_TABLE}"
    )


def audit_predictions(
    spark: SparkSession, predictions: str, output: str, strict: bool = False
) -> DataFrame:
    """Validate scored accounts against the column domains and count violations per column.

    Writes ``violations.parquet``. With ``strict``, raises ``ValueError`` after the write if any
    predicted class is not 0 or 1.
    """
    schema = subset(
        PREDICTIONS, "customer_id", *(d.column for d in audit.PREDICTION_DOMAINS)
    )
    predictions_df = read_predictions(spark, predictions, schema)
    violations_df = write_table(
        audit.find_violations(predictions_df), f"{output}/violations.parquet"
    )
    if strict and (
        invalid_count := violations_df.filter(
            col("column_name") == "predicted_value"
        ).count()
    ):
        raise ValueError(
            f"{invalid_count} rows have a predicted_value that is not 0 or 1"
        )
    return audit.count_violations(violations_df, predictions_df)


def build_book(
    spark: SparkSession,
    predictions: str,
    output: str,
    projection: Projection = Projection(),
    seed: int = DEFAULT_SEED,
    draw_rates: bool = False,
) -> DataFrame:
    """Compute customer lifetime value (CLV) for each scored customer.

    Set ``draw_rates`` to sample the revenue factor and funding rate for raw model output that
    lacks them, such as that of :func:`score_churn`. Writes ``book.parquet``, ``book.csv``,
    ``summary.json`` and, for rows without a valid prediction, ``rejected.parquet``.
    """
    scored_df = read_predictions(spark, predictions, seed=seed, draw_rates=draw_rates)
    return write_book(
        scored_df, valuation.get_rejected_predictions(scored_df), output, projection
    )


def write_book(
    scored_df: DataFrame, rejected_df: DataFrame, output: str, projection: Projection
) -> DataFrame:
    """Write the valued book, its CSV export, its summary and the rejected rows.

    The export and summary read from the persisted table, so the valuation runs only once.
    """
    book = write_table(
        valuation.build_valued_book(scored_df, projection), f"{output}/{BOOK_TABLE}"
    )
    write_tasks = [
        partial(write_csv, book, f"{output}/book.csv"),
        partial(write_summary, book, output, projection),
        partial(write_table, rejected_df, f"{output}/rejected.parquet"),
    ]
    run_concurrently(scored_df.sparkSession, write_tasks)
    return book


def write_summary(book: DataFrame, output: str, projection: Projection) -> None:
    """Report the book's totals, and the assumptions behind them, in ``summary.json``."""
    summary = summarize_book(book).first().asDict()
    write_document(
        book.sparkSession, f"{output}/summary.json", asdict(projection) | summary
    )
    _LOG.info("valued the book: %s", summary)
