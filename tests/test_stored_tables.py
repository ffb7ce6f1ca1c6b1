"""Tests that a batch reads and rewrites only the stored table partitions it affects."""

import re

from bookvalue.sources.batch_tables import HistoryTable, KeyedTable, read_committed
from bookvalue.sources.schemas import PREDICTION_UPDATES, PREDICTIONS
from bookvalue.streaming.accounts import track_portfolio
from bookvalue.streaming.feed import FileFeed, replay_log
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import at, make_df, make_prediction, write

EVENTS_SCHEMA = {"id": "int", "time": "timestamp"}


def get_scanned_partitions(df) -> set[tuple[int, int]]:
    matches = (re.search(r"batch=(\d+)/part=(\d+)", path) for path in df.inputFiles())
    return {(int(match[1]), int(match[2])) for match in matches}


def test_lookup_reads_and_snapshot_rewrites_only_affected_bucket(spark, tmp_path):
    schema = {"id": "bigint", "value": "int"}
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], snapshot_every=2, buckets=5
    )
    table.upsert(0, spark.range(100).selectExpr("id", "0 AS value"))
    key_df = make_df(spark, {"id": "int"}, [{"id": 7}])
    ((_, bucket),) = get_scanned_partitions(table.lookup(key_df))

    for batch_id in (1, 2):
        table.upsert(batch_id, make_df(spark, schema, [{"id": 7, "value": batch_id}]))
    reopened_table = KeyedTable(spark, str(tmp_path), schema, ["id"])
    assert get_scanned_partitions(reopened_table.lookup(key_df)) == {(2, bucket)}
    assert reopened_table.buckets_written_by(2) == [bucket]
    assert_same_rows(reopened_table.read(), [(n, 2 * (n == 7)) for n in range(100)])


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    node_row_count = shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    return node_row_count + sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )


def test_lookup_across_all_buckets_does_not_shuffle_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = KeyedTable(
        session, str(tmp_path), {"id": "bigint", "value": "int"}, ["id"], buckets=3
    )
    table.upsert(0, session.range(20_000).selectExpr("id", "0 AS value"))
    matched_df = table.lookup(
        session.range(0, 30_000, 100).selectExpr("CAST(id AS int) AS id")
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 20_000, 100))
    assert (
        0 < count_shuffled_rows(matched_df._jdf.queryExecution().executedPlan()) < 2_000
    )


def test_late_record_scans_only_its_week_and_partitions_are_compacted(spark, tmp_path):
    table = HistoryTable(
        spark, str(tmp_path), EVENTS_SCHEMA, "id", "time", compact_at=2
    )

    def ingest_batch(
        batch_id: int, dates_by_id: dict[int, str]
    ) -> set[tuple[int, int]]:
        batch_df = make_df(
            spark,
            EVENTS_SCHEMA,
            [{"id": n, "time": at(day)} for n, day in dates_by_id.items()],
        )
        new_df = table.unseen(batch_df, before=batch_id)
        table.append(batch_id, new_df)
        return get_scanned_partitions(new_df)

    ingest_batch(0, {month: f"2024-{month:02}-01" for month in range(1, 13)})
    assert (
        len(ingest_batch(1, {1: "2024-01-01", 13: "2024-01-02", 14: "2024-12-01"})) == 2
    )
    assert len(ingest_batch(2, {13: "2024-01-02", 15: "2024-01-03"})) == 2
    assert [batch_id for batch_id, _ in ingest_batch(3, {1: "2024-01-01"})] == [2]

    assert collect_rows(table.added_by(2), "id") == [(15,)]
    committed_df = read_committed(spark, str(tmp_path)).select("id", "batch")
    assert_same_rows(
        committed_df, [*((n, 0) for n in range(1, 13)), (13, 1), (14, 1), (15, 2)]
    )


def test_portfolio_totals_recover_after_extreme_balance_is_corrected(spark, tmp_path):
    predictions = [make_prediction("K1"), make_prediction("K2", balance=1e30)]
    initial_path = write(tmp_path / "start.parquet", PREDICTIONS, predictions)
    timestamps = {"scored_at": at("2025-07-01"), "logged_at": at("2025-07-01")}
    correction = make_prediction("K2", update_id=1, is_closed=False, **timestamps)
    write(tmp_path / "landing" / "0.parquet", PREDICTION_UPDATES, [correction])
    totals_df = track_portfolio(
        spark, initial_path, FileFeed(f"{tmp_path}/landing"), f"{tmp_path}/out"
    )
    assert_same_rows(totals_df.select("customers", "total_clv"), [(2, 2 * 8259.55)])


def test_partitioned_log_is_replayed_in_place(spark, tmp_path):
    log_path, batches = f"{tmp_path}/log", []
    rows = [{"id": event_id, "time": at("2025-01-01")} for event_id in range(3)]
    make_df(spark, EVENTS_SCHEMA, rows).write.parquet(log_path, partitionBy="id")
    feed = replay_log(spark, log_path)
    feed.run(
        feed.read(spark, EVENTS_SCHEMA),
        str(tmp_path),
        lambda _, df: batches.append(collect_rows(df, "id")),
    )
    assert feed.landing == log_path and sorted(batches) == [[(0,)], [(1,)], [(2,)]]
