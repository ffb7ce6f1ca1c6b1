"""Test that restarted incremental jobs and pipelines produce the same result as an uninterrupted run."""

import json

import pytest
from bookvalue.operators.campaign import monthly_arrivals
from bookvalue.operators.offers import with_offers
from bookvalue.operators.valuation import enrich_accounts
from bookvalue.plans import deliveries
from bookvalue.sources.batch_tables import KeyedTable
from bookvalue.sources.schemas import CONTACTS, PREDICTION_UPDATES, PREDICTIONS
from bookvalue.sources.tables import load_table
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import at, make_df, make_prediction, write


def get_modification_times(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    schema = {"key": "int", "value": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    batches = [{1: 10, 2: 20}, {2: 21}, {}, {3: 30, 1: None}, {2: 22}]
    expected_states = [{}]
    for batch_id, changes in enumerate(batches):
        rows = [{"key": key, "value": value} for key, value in changes.items()]
        table.upsert(batch_id, make_df(spark, schema, rows))
        expected_states.append(expected_states[-1] | changes)
    table.upsert(1, make_df(spark, schema, [{"key": 9, "value": 9}]))

    for batch_id, state in enumerate(expected_states):
        assert_same_rows(table.read(before=batch_id), state.items())
    assert collect_rows(
        table.lookup(make_df(spark, schema, [{"key": 2}] * 2), before=4)
    ) == [(2, 21)]


def test_late_arriving_stale_update_does_not_reopen_closed_account(spark, tmp_path):
    def make_update(update_id, customer_id, scored_at, logged_at, is_closed=False):
        timestamps = {"scored_at": at(scored_at), "logged_at": at(logged_at)}
        return make_prediction(
            customer_id, update_id=update_id, is_closed=is_closed, **timestamps
        )

    def apply_updates(update_log):
        updates_path = write(
            tmp_path / "updates.parquet", PREDICTION_UPDATES, update_log
        )
        book_df = deliveries.update_book(
            spark, initial_path, updates_path, str(tmp_path / "out")
        )
        return collect_rows(book_df, "customer_id", "origin", "update_id")

    initial_path = write(
        tmp_path / "start.parquet", PREDICTIONS, [make_prediction("K1")]
    )
    update_log = [
        make_update(1, "K1", "2025-07-20", "2025-07-20", is_closed=True),
        make_update(2, "K1", "2025-07-10", "2025-08-02"),
    ]
    assert apply_updates(update_log) == []
    reopen_update = make_update(3, "K1", "2025-08-05", "2025-08-05")
    assert apply_updates([*update_log, reopen_update]) == [("K1", "updated", 3)]


def test_merge_skips_existing_contacts_and_leaves_other_partitions_untouched(
    spark, tmp_path
):
    def merge_delivery(delivery_name, dates_by_id):
        rows = [
            {"contact_id": contact_id, "contacted_at": at(day)}
            for contact_id, day in dates_by_id.items()
        ]
        deliveries.merge_contacts(
            str(tmp_path), delivery_name, make_df(spark, CONTACTS, rows)
        )

    merge_delivery("first", {1: "2024-01-05", 2: "2024-02-05"})
    january_mtimes = get_modification_times(tmp_path / "month_start=2024-01-01")
    merge_delivery("second", {2: "2024-02-05", 3: "2024-02-06"})
    assert (
        january_mtimes
        and get_modification_times(tmp_path / "month_start=2024-01-01")
        == january_mtimes
    )
    stored_df = spark.read.parquet(str(tmp_path)).select("contact_id", "delivery")
    assert_same_rows(stored_df, [(1, "first"), (2, "first"), (3, "second")])
