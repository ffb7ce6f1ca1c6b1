"""Jobs that incrementally merge an append-only log into stored tables, one delivery at a time.

A delivery is the batch of records logged in one UTC month or quarter. Each merge is idempotent and
is checkpointed on completion, so an interrupted job can safely be restarted.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    timestamp_micros,
    unix_micros,
)

from bookvalue.assumptions import ProductValues, Projection
from bookvalue.functions.periods import period_start
from bookvalue.functions.records import create_constant_df
from bookvalue.operators import book_updates, score_updates
from bookvalue.operators.offers import (
    opportunity_sort_order,
    build_recommendations,
    with_offers,
)
from bookvalue.operators.ordering import with_row_number
from bookvalue.operators.valuation import build_valued_book
from bookvalue.session import run_concurrently
from bookvalue.sources import schemas
from bookvalue.sources.batch_tables import KeyedTable
from bookvalue.sources.documents import (
    exists,
    list_matching_paths,
    read_document,
    write_document,
)
from bookvalue.sources.scratch import materialize
from bookvalue.sources.tables import read_table, write_table

_STORED_BOOK_SCHEMA = {
    **schemas.PREDICTIONS,
    **schemas.BOOK,
    "origin": "string",
    **schemas.subset(schemas.PREDICTION_UPDATES, "is_closed", "update_id", "scored_at"),
}
_STORED_SCORES_SCHEMA = {
    **schemas.SCORED_CUSTOMERS,
    **dict.fromkeys(
        score_updates.LATEST_SCORE_COLUMNS.values(), score_updates.LATEST_SCORE_TYPE
    ),
}
_STORED_CONTACTS_SCHEMA = {
    **schemas.CONTACTS,
    "month_start": "date",
    "delivery": "string",
}


def for_each_delivery(
    log_df: DataFrame,
    period: str,
    output: str,
    merge_fn: Callable[..., None],
    *aggregates: Column,
) -> None:
    """Call ``merge_fn(delivery_name, records)`` for each new or changed delivery, in time order.

    Any ``aggregates`` are computed per delivery and passed as additional positional arguments.
    """
    spark = log_df.sparkSession
    logged_micros = unix_micros("logged_at")
    delivery_stats = log_df.groupBy(
        period_start("logged_at", period).cast("string")
    ).agg(F.min(logged_micros), F.max(logged_micros), count("*"), *aggregates)
    for delivery_name, min_micros, max_micros, record_count, *agg_values in sorted(
        delivery_stats.collect()
    ):
        checkpoint_path = f"{output}/finished_deliveries/{delivery_name}.json"
        checkpoint = {
            "records": record_count,
            "first_logged_micros": min_micros,
            "last_logged_micros": max_micros,
        }
        if (
            exists(spark, checkpoint_path)
            and read_document(spark, checkpoint_path) == checkpoint
        ):
            continue
        time_range = (
            timestamp_micros(lit(min_micros)),
            timestamp_micros(lit(max_micros)),
        )
        merge_fn(
            delivery_name,
            log_df.filter(col("logged_at").between(*time_range)),
            *agg_values,
        )
        write_document(spark, checkpoint_path, checkpoint)


def load_contacts(spark: SparkSession, contacts: str, output: str) -> DataFrame:
    """Load marketing records one quarter at a time into the month-partitioned ``contacts`` table."""
    table = f"{output}/contacts"
    log_df = read_table(spark, contacts, schemas.CONTACTS)
    months = collect_set(period_start("contacted_at", "month"))
    for_each_delivery(log_df, "quarter", output, partial(merge_contacts, table), months)
    if not exists(spark, table):
        return create_constant_df(spark, [], **_STORED_CONTACTS_SCHEMA)
    return spark.read.schema(schemas.to_ddl(_STORED_CONTACTS_SCHEMA)).parquet(table)


def merge_contacts(
    table: str, delivery: str, records: DataFrame, months: Sequence[date] | None = None
) -> None:
    """Deduplicate contacts and write the new ones to ``month_start=<month>/delivery=<name>``.

    Reads only the delivery's ``months`` and overwrites only its own partitions, so a retry replaces
    any previous or partial write without affecting other deliveries.
    """
    spark = records.sparkSession
    incoming = records.withColumns(
        {
            "month_start": period_start("contacted_at", "month"),
            "delivery": lit(delivery),
        }
    )
    if months is None:
        months = incoming.agg(collect_set("month_start")).first()[0]
    existing_partitions = [
        path
        for month in months
        for path in list_matching_paths(
            spark, f"{table}/month_start={month}/delivery=*"
        )
        if not path.endswith(f"/delivery={delivery}")
    ]
    new_contacts = incoming.distinct()
    if existing_partitions:
        existing_ids = (
            spark.read.schema("contact_id bigint")
            .option("basePath", table)
            .parquet(*existing_partitions)
        )
        new_contacts = new_contacts.join(existing_ids, "contact_id", "left_anti")
    writer = new_contacts.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table, mode="overwrite", partitionBy=["month_start", "delivery"])


def open_book_table(
    spark: SparkSession,
    predictions: str,
    base_dir: str,
    projection: Projection = Projection(),
) -> KeyedTable:
    """Open the keyed book table in ``base_dir``, initializing it from ``predictions`` on first use."""
    book = KeyedTable(
        spark, f"{base_dir}/book", _STORED_BOOK_SCHEMA, key=["customer_id"]
    )
    if not book.batches.numbers():
        valued_book = build_valued_book(
            read_table(spark, predictions, schemas.PREDICTIONS), projection
        )
        book.upsert(0, book_updates.build_initial_book(valued_book))
    return book


def update_book(
    spark: SparkSession,
    predictions: str,
    updates: str,
    output: str,
    projection: Projection = Projection(),
) -> DataFrame:
    """Upsert re-scored, new and closed accounts into ``book`` and return its open accounts.

    Only the affected customers are valued and written. Rejected updates go to ``quarantine``.
    """
    log_df = read_table(spark, updates, schemas.PREDICTION_UPDATES)
    book = open_book_table(spark, predictions, output, projection)

    def merge_delivery(delivery_name: str, delivery: DataFrame) -> None:
        latest_updates = book_updates.get_latest_updates(delivery, projection)
        changes = book_updates.compute_book_changes(
            latest_updates, book.lookup(delivery)
        )
        _commit_delivery(
            book,
            changes,
            partial(book_updates.unusable_updates, delivery),
            output,
            delivery_name,
        )

    for_each_delivery(log_df, "month", output, merge_delivery)
    return book.read().filter(~col("is_closed")).drop("is_closed")


def update_offers(
    spark: SparkSession,
    scores: str,
    updates: str,
    output: str,
    values: ProductValues = ProductValues(),
) -> DataFrame:
    """Upsert new propensities into ``scores`` and return a before/after comparison of offers and ranks.

    Writes the refreshed ``recommendations.parquet``. Rejected updates go to ``quarantine``.
    """
    log_df = read_table(spark, updates, schemas.PROPENSITY_UPDATES)
    table = KeyedTable(
        spark, f"{output}/scores", _STORED_SCORES_SCHEMA, key=["customer_id"]
    )
    if not table.batches.numbers():
        initial_scores = read_table(spark, scores, schemas.SCORED_CUSTOMERS)
        table.upsert(0, score_updates.initialize_score_state(initial_scores))

    def merge_delivery(delivery_name: str, delivery: DataFrame) -> None:
        affected_customers = materialize(table.lookup(delivery))
        changes = score_updates.merge_scores(
            affected_customers, score_updates.get_latest_scores(delivery)
        )
        get_rejected = partial(
            score_updates.unusable_scores, delivery, affected_customers
        )
        _commit_delivery(table, changes, get_rejected, output, delivery_name)

    def rank_initial_offers() -> DataFrame:
        offers = with_offers(table.read(before=1), values)
        ranking_input = offers.select(
            "customer_id", "next_best_offer", "opportunity_value"
        )
        return with_row_number(
            ranking_input, opportunity_sort_order(), name="opportunity_rank"
        )

    def merge_and_rank() -> DataFrame:
        for_each_delivery(log_df, "month", output, merge_delivery)
        merged_scores = score_updates.with_products_updated(table.read())
        recommendations = build_recommendations(
            with_offers(merged_scores, values), "products_updated"
        )
        return write_table(recommendations, f"{output}/recommendations.parquet")

    before, after = run_concurrently(spark, [rank_initial_offers, merge_and_rank])
    return score_updates.compare_offers(before, after)


def _commit_delivery(
    table: KeyedTable,
    changes: DataFrame,
    get_rejected: Callable[[], DataFrame],
    output: str,
    delivery_name: str,
) -> None:
    """Upsert a delivery's changes and concurrently quarantine its rejected records."""
    write_tasks = [
        lambda: table.upsert(table.batches.next_number(), changes),
        lambda: write_table(
            get_rejected(), f"{output}/quarantine/delivery={delivery_name}"
        ),
    ]
    run_concurrently(changes.sparkSession, write_tasks)
