"""Test the CLI, the query catalog, the shared scratch directory and the query plans."""

import json

import pytest

from bookvalue import cli
from bookvalue.queries.catalog import get_named_queries, register_views
from bookvalue.sources.scratch import create_local_scratch_dir, new_scratch_path
from bookvalue.sources.tables import table_path
from tests.comparison import assert_matches_reference_sql, get_query_plan


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_cli_passes_options_to_job_settings(run, small_tables, tmp_path):
    predictions_path = table_path(small_tables, "churn_predictions")
    run(
        f"build-book --predictions {predictions_path} --output {tmp_path} --horizon-years 3"
    )
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["discount_rate"], summary["horizon_years"]) == (0.1, 3)


def test_cli_parses_date_and_list_options(spark, run, small_tables, tmp_path):
    contacts_path = table_path(small_tables, "campaign_contacts")
    options = "--learn-before 2024-01-01 --features contact age"
    run(f"encode-features --contacts {contacts_path} --output {tmp_path} {options}")
    vocabulary = (
        spark.read.parquet(f"{tmp_path}/vocabulary.parquet").orderBy("slot").collect()
    )
    assert [entry.value for entry in vocabulary] == ["cellular", "telephone", "unknown"]


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "options:" in capsys.readouterr().out


def test_book_view_can_be_queried_with_sql(spark, small_tables):
    session = spark.newSession()
    assert {"book", "offers", "branches"} < set(register_views(session, small_tables))
    assert_matches_reference_sql(
        session.sql("SELECT * FROM book"), "clv_book_job", small_tables
    )


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_local_scratch_dir_is_rejected_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_local_scratch_dir("yarn")


@pytest.mark.parametrize(
    "name", ["clv_yearly_cash_flows", "ledger_normalisation", "churn_feature_table"]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_tables, name):
    plan = get_query_plan(get_named_queries()[name](spark, small_tables))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "name, step",
    [
        ("offer_target_list", "TakeOrderedAndProject"),
        ("customer_explorer", "TakeOrderedAndProject"),
        ("retention_priority_lists", "WindowGroupLimit"),
        ("clv_tier_migration", "WindowGroupLimit"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, name, step):
    plan = get_query_plan(get_named_queries()[name](spark, small_tables))
    assert step in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_panel_query_uses_column_pruning_and_predicate_pushdown(spark, small_tables):
    plan = get_query_plan(
        get_named_queries()["portfolio_value_tiers"](spark, small_tables)
    )
    assert "In(predicted_value, [0,1])" in plan and "customer_id" not in plan
