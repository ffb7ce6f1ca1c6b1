"""Test file ingestion, incremental loads and the use of delivered files as job inputs."""

import json

import pytest
from bookvalue.plans import dashboard, from_files, ingest, valuation
from bookvalue.plans.inputs import (
    read_book,
    read_lines,
    read_predictions,
)
from bookvalue.sources.schemas import ACCOUNTS, BOOK, PREDICTIONS
from bookvalue.sources.tables import MissingColumnsError, read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import (
    CAMPAIGN_HEADER,
    PREDICTION_HEADER,
    make_campaign_line,
    make_prediction,
    write,
)


def write_input_file(path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\r\n".join(lines))
    return str(path)


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "out")
    malformed_line = make_campaign_line(age="4x")
    write_input_file(
        input_dir / "a.csv",
        CAMPAIGN_HEADER,
        make_campaign_line(age="30"),
        "",
        malformed_line,
    )
    ingest.ingest_campaign_files(spark, str(input_dir), output_dir)
    write_input_file(
        input_dir / "b.csv", CAMPAIGN_HEADER, make_campaign_line(age="31"), "1;2"
    )
    ingest.ingest_campaign_files(spark, str(input_dir), output_dir)

    ingested = ingest.open_campaign_lines(spark, output_dir)
    records_df = ingested.records().select("file_name", "line_no", "age")
    first_uri = f"file:{input_dir}/a.csv"
    second_uri = f"file:{input_dir}/b.csv"
    assert_same_rows(records_df, [(first_uri, 2, 30), (second_uri, 2, 31)])
    assert_same_rows(
        ingested.quarantine(),
        [
            (first_uri, 4, "bad", "age is not a 32-bit integer", malformed_line),
            (second_uri, 3, "bad", "2 fields instead of 17", "1;2"),
        ],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    line_numbers = range(1, 1001)
    lines_df = read_lines(
        session, write_input_file(tmp_path / "long.csv", *map(str, line_numbers))
    )
    assert_same_rows(
        lines_df, [(f"file:{tmp_path}/long.csv", n, str(n)) for n in line_numbers]
    )


def test_read_predictions_accepts_scorer_export(spark, tmp_path):
    header = f"{PREDICTION_HEADER},PredictionConfidenceBand"
    line = "007,Dual,650,10,20,2,1,1,0.8,9"
    row = read_predictions(
        spark, write_input_file(tmp_path / "scores.csv", header, line)
    ).first()
    assert (row.customer_id, row.predicted_value, row.prediction_confidence) == (
        "007",
        1,
        0.8,
    )
    assert 0.2 <= row.ftp_rate <= 0.3
    no_confidence_path = write_input_file(
        tmp_path / "unsure.csv", header.replace("Confidence", "Mood"), line
    )
    with pytest.raises(MissingColumnsError, match="PredictionConfidence"):
        read_predictions(spark, no_confidence_path)


def test_read_book_tolerates_missing_and_malformed_values(spark, tmp_path):
    other_columns = [
        name.upper()
        for name in BOOK
        if "predict" not in name and "probability" not in name
    ]
    header = ",".join(
        ["PredictedValue,PredictionConfidence,Survival_Probability", *other_columns]
    )
    prefixes = ("1,0.75,", "0,0.75,0", "?,n/a,")
    lines = [",".join([prefix, *["12f"] * len(other_columns)]) for prefix in prefixes]
    book_df = read_book(spark, write_input_file(tmp_path / "book.csv", header, *lines))
    actual = collect_rows(
        book_df, "churn_probability", "survival_probability", "risk_adjusted_clv"
    )
    assert actual == [(0.75, 0.25, None), (0.25, 0, None), (1, 0, None)]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = ",".join(["country", *reversed(ACCOUNTS)])
    path = write_input_file(
        tmp_path / "accounts.csv", header, 'Spain,1,9.5,0,1,2,NaN,"",40.0,Male,,0042'
    )
    row = read_table(spark, path, ACCOUNTS).first()
    assert (row.customer_id, row.credit_score, row.age, row.country) == (
        "0042",
        None,
        40,
        "Spain",
    )
    assert row.tenure is None


def test_builds_book_from_scorer_files_with_same_name(spark, tmp_path):
    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    header = f"{PREDICTION_HEADER},GENDER"
    line = "K1,Dual,650,10,20,2,1,1,0.8,Male"
    write_input_file(
        tmp_path / "files/a/scores.csv",
        header,
        line,
        line.replace("K1", "K2"),
        line[2:],
    )
    updated_lines = [
        header,
        line.replace(",10,", ",99,"),
        line.replace("K1", "K2").replace("0.8", "80"),
    ]
    write_input_file(
        tmp_path / "files/b/scores.csv", *map(reverse_fields, updated_lines)
    )
    book_df = from_files.value_scorer_output(
        spark, f"{tmp_path}/files/*/scores.csv", str(tmp_path)
    )

    actual_df = book_df.select(
        "customer_id", "line_no", "balance", "estimated_salary", "gender"
    )
    assert_same_rows(
        actual_df, [("K1", 2, 99.0, 20.0, "Male"), ("K2", 3, 10.0, 20.0, "Male")]
    )
    reasons = collect_rows(spark.read.parquet(f"{tmp_path}/rejected.parquet"), "reason")
    assert sorted(reason.split()[0] for (reason,) in reasons) == [
        "customer_id",
        "prediction_confidence",
    ]
    assert_same_rows(
        read_book(spark, f"{tmp_path}/book.csv").select(*BOOK), book_df.select(*BOOK)
    )
    assert json.loads((tmp_path / "summary.json").read_text())["negative_accounts"] == 2


def test_supplied_ftp_rate_is_not_resampled(spark, tmp_path):
    lines = (f"{PREDICTION_HEADER},FTP_RATE", "K1,Dual,650,10,20,2,1,1,0.8,0.5")
    row = read_predictions(
        spark, write_input_file(tmp_path / "scores.csv", *lines)
    ).first()
    assert row.ftp_rate == 0.5 and row.revenue_noise > 0


def test_book_with_multiline_label_round_trips_through_csv(spark, tmp_path):
    rows = [
        make_prediction("K1", credit_tier='two\nlines, "quoted"'),
        make_prediction("K2"),
    ]
    predictions_path = write(tmp_path / "in.parquet", PREDICTIONS, rows)
    book_df = valuation.build_book(spark, predictions_path, str(tmp_path))
    assert_same_rows(
        read_book(spark, f"{tmp_path}/book.csv").select(*BOOK), book_df.select(*BOOK)
    )
    assert (
        dashboard.explore_book(spark, f"{tmp_path}/book.csv", str(tmp_path)).count()
        == 2
    )
