"""End-to-end jobs that ingest raw files, quarantine malformed lines and compute results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull, isnull, when

from bookvalue.assumptions import DEFAULT_SEED, ProductValues, Projection
from bookvalue.models.boosting import BoostingSettings
from bookvalue.operators.campaign import LABELS
from bookvalue.operators.ordering import top_n_per_group
from bookvalue.operators.valuation import prediction_rejection_reason, simulated_rates
from bookvalue.plans import ingest, offers, training, valuation
from bookvalue.plans.inputs import with_contact_ids
from bookvalue.sources.tables import is_csv_path


def value_scorer_output(
    spark: SparkSession,
    predictions: str,
    output: str,
    projection: Projection = Projection(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the book from raw scoring output, simulating the revenue factor and funding rate.

    ``predictions`` is the path to the scoring tool's files, a table of their lines, or a table of
    scored accounts. Files and lines are first ingested into ``prediction_records``, which
    quarantines malformed lines. Valid lines are deduplicated per customer, keeping the last by file
    name and line number. Writes the same outputs as ``build-book``, with invalid rows in
    ``rejected.parquet``.
    """
    is_table = not is_csv_path(spark, predictions)
    if is_table and "raw_line" not in spark.read.parquet(predictions).columns:
        return valuation.build_book(
            spark, predictions, output, projection, seed, draw_rates=True
        )
    ingest.ingest_prediction_files(spark, predictions, output)
    reason = when(isnull("customer_id"), "customer_id is missing").otherwise(
        prediction_rejection_reason()
    )
    flagged = (
        ingest.open_prediction_lines(spark, output)
        .records()
        .withColumn("reason", reason)
    )
    sort_order = [desc("file_name"), desc("line_no")]
    latest_records = top_n_per_group(
        flagged.filter(isnull("reason")), sort_order, 1, by=["customer_id"]
    )
    scored_accounts = latest_records.drop("position", "reason").withColumns(
        simulated_rates(seed)
    )
    return valuation.write_book(
        scored_accounts, flagged.filter(isnotnull("reason")), output, projection
    )


def recommend_from_files(
    spark: SparkSession,
    files: str,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
    values: ProductValues = ProductValues(),
) -> DataFrame:
    """Ingest marketing files, train on the valid records and rank an offer for each record.

    Writes the same outputs as ``ingest-campaign-files``, ``train-and-score`` and
    ``recommend-offers``. Returns the recommendations with each customer's source file, line number
    and labels.
    """
    scores_path = f"{output}/{training.SCORES_TABLE}"
    ingest.ingest_campaign_files(spark, files, output)
    training.train_and_score(
        spark, f"{output}/{ingest.CAMPAIGN_RECORDS}", output, settings
    )
    recommendations = offers.recommend_offers(spark, scores_path, output, values)
    line_keys = (
        ingest.open_campaign_lines(spark, output)
        .records()
        .select("file_name", "line_no")
    )
    customers = spark.read.parquet(scores_path).select(
        "contact_id", "customer_id", *LABELS
    )
    return (
        with_contact_ids(line_keys)
        .join(customers, "contact_id")
        .join(recommendations, "customer_id")
    )
