"""Streaming jobs that process propensity updates and contacts from an active campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, lit

from bookvalue.assumptions import TERM_DEPOSIT, ProductValues
from bookvalue.functions.numeric import or_zero
from bookvalue.functions.periods import utc_midnight, period_start
from bookvalue.models.propensity import PropensityModel
from bookvalue.operators.campaign import purchase_flag, with_labels
from bookvalue.operators.offers import sale_values, with_offers
from bookvalue.operators.score_updates import (
    LATEST_SCORE_COLUMNS,
    get_latest_scores,
    merge_scores,
    initialize_score_state,
)
from bookvalue.sources import schemas
from bookvalue.sources.batch_tables import HistoryTable, KeyedTable
from bookvalue.sources.scratch import materialize
from bookvalue.sources.tables import read_table
from bookvalue.streaming.feed import FileFeed

_OFFERS_SCHEMA = {
    "customer_id": "string",
    "last_scored_at": "timestamp",
    **schemas.PROPENSITIES,
    **schemas.BEST_OFFER,
}
_CONTACT_KEY_SCHEMA = schemas.subset(schemas.CONTACTS, "contact_id", "contacted_at")
_WEEKLY_UPTAKE_SCHEMA = {
    "branch_id": "bigint",
    "week_start": "date",
    "contacts": "bigint",
    "buyers": "bigint",
    "talk_seconds": "bigint",
}
_PRICED_CONTACTS_SCHEMA = {
    **_CONTACT_KEY_SCHEMA,
    "propensity": "double",
    "product_value": "double",
    "expected_value": "double",
}


def _open_contact_history(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> HistoryTable:
    return HistoryTable(spark, path, schema, key="contact_id", time="contacted_at")


def refresh_offers(
    spark: SparkSession,
    scores: str,
    feed: FileFeed,
    output: str,
    values: ProductValues = ProductValues(),
) -> DataFrame:
    """Maintain ``offers``, the next best offer for each customer with a propensity update.

    Spark's state store holds one row per customer with the latest update for each product. On the
    first run, ``scores`` is bucketed by key into ``customers``, so each batch reads only the
    buckets it needs.
    """
    customers_table = KeyedTable(
        spark, f"{output}/customers", schemas.SCORED_CUSTOMERS, ["customer_id"]
    )
    if not customers_table.batches.numbers():
        customers_table.upsert(0, read_table(spark, scores, schemas.SCORED_CUSTOMERS))
    offers_table = KeyedTable(
        spark, f"{output}/offers", _OFFERS_SCHEMA, key=["customer_id"]
    )
    last_scored_at = greatest(
        *(f"{name}.scored_at" for name in LATEST_SCORE_COLUMNS.values())
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        # Evaluating the batch commits the state store, so it must be evaluated once and in full.
        batch_df = materialize(batch_df)
        merged_df = merge_scores(
            initialize_score_state(customers_table.lookup(batch_df)), batch_df
        )
        offers_df = with_offers(merged_df, values).withColumn(
            "last_scored_at", last_scored_at
        )
        offers_table.upsert(batch_number, offers_df)

    updates_df = feed.read(spark, schemas.PROPENSITY_UPDATES)
    feed.run(get_latest_scores(updates_df), output, process_batch, output_mode="update")
    return offers_table.read()


def track_uptake(spark: SparkSession, feed: FileFeed, output: str) -> DataFrame:
    """Maintain ``weekly_uptake``: contacts, sales and talk time per branch and UTC week.

    ``counted_contacts`` tracks the contacts included in these totals. Late records are counted in
    the week of their event time.
    """
    counted_table = _open_contact_history(
        spark,
        f"{output}/counted_contacts",
        {**_CONTACT_KEY_SCHEMA, **_WEEKLY_UPTAKE_SCHEMA},
    )
    uptake_table = KeyedTable(
        spark,
        f"{output}/weekly_uptake",
        _WEEKLY_UPTAKE_SCHEMA,
        key=["branch_id", "week_start"],
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        counted_table.append(
            batch_number, counted_table.unseen(batch_df, before=batch_number)
        )
        uptake_table.add(
            batch_number,
            counted_table.added_by(batch_number).select(*_WEEKLY_UPTAKE_SCHEMA),
        )

    contacts_df = feed.read(spark, schemas.CONTACTS).filter(isnotnull("branch_id"))
    increments_df = contacts_df.select(
        *_CONTACT_KEY_SCHEMA,
        "branch_id",
        period_start("contacted_at", "week").alias("week_start"),
        lit(1).cast("bigint").alias("contacts"),
        purchase_flag().cast("bigint").alias("buyers"),
        or_zero("duration").cast("bigint").alias("talk_seconds"),
    )
    feed.run(increments_df, output, process_batch)
    return uptake_table.read().withColumn(
        "uptake_rate", col("buyers") / col("contacts")
    )


def score_arrivals(
    spark: SparkSession,
    models: str,
    feed: FileFeed,
    output: str,
    since: date | None = None,
    values: ProductValues = ProductValues(),
) -> DataFrame:
    """Append each contact's term deposit propensity and expected value to ``priced_contacts``.

    Each contact is written exactly once. ``models`` is a directory of saved models. Contacts made
    before the UTC date ``since`` are skipped.
    """
    model = PropensityModel.load(spark, f"{models}/{TERM_DEPOSIT.key}")
    priced_table = _open_contact_history(
        spark, f"{output}/priced_contacts", _PRICED_CONTACTS_SCHEMA
    )

    def process_batch(batch_number: int, batch_df: DataFrame) -> None:
        scored_df = model.score(priced_table.unseen(batch_df, before=batch_number))
        expected_value = col("propensity") * col("product_value")
        priced_table.append(
            batch_number, scored_df.withColumn("expected_value", expected_value)
        )

    contacts_df = with_labels(feed.read(spark, schemas.CONTACTS))
    if since:
        contacts_df = contacts_df.filter(col("contacted_at") >= utc_midnight(since))
    product_value = sale_values(values)[TERM_DEPOSIT].alias("product_value")
    feed.run(
        contacts_df.select(*_CONTACT_KEY_SCHEMA, *model.features.names, product_value),
        output,
        process_batch,
    )
    return priced_table.read()
