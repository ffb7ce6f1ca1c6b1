"""Test distributed row numbers, running totals and quantiles against single-node references."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, spark_partition_id
from bookvalue.operators.joins import broadcast_if_small, join_null_safe
from bookvalue.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_totals,
)
from tests.comparison import assert_same_rows, get_query_plan, collect_rows
from tests.samples import make_df

_RNG = random.Random(1)
# Skewed data: one group holds about half of the rows, and one amount appears in about a third.
ROWS = [
    {
        "id": row_id,
        "team": _RNG.choice(["hot"] * 4 + ["a", "b", None, f"alone {row_id}"]),
        "amount": _RNG.choice([7, _RNG.randint(-50, 50), _RNG.randint(-50, 500)]),
    }
    for row_id in range(1200)
]


@pytest.fixture(params=[1, 7])
def rows(scattered, request):
    schema = {"id": "int", "team": "string", "amount": "int"}
    return make_df(scattered, schema, ROWS).repartition(request.param)


def reference_sorted_amounts(group_cols):
    sorted_pdf = pd.DataFrame(ROWS).sort_values(
        ["amount", "id"], ascending=[False, True]
    )
    return (
        sorted_pdf.set_index("id")
        .assign(book=0)
        .groupby(group_cols or "book", dropna=False)
        .amount
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_pandas(rows, by):
    ranked_df = with_row_number(rows, [desc("amount"), "id"], by, size_name="size")
    row_numbers = reference_sorted_amounts(by).cumcount() + 1
    expected = zip(
        row_numbers.index, row_numbers, reference_sorted_amounts(by).transform("size")
    )
    assert_same_rows(ranked_df.select("id", "position", "size"), expected)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_pandas(rows, by):
    totals_df = with_running_totals(rows, [desc("amount"), "id"], ["amount"], by)
    running_totals = reference_sorted_amounts(by).cumsum()
    expected = zip(
        running_totals.index,
        running_totals,
        reference_sorted_amounts(by).transform("sum"),
    )
    assert_same_rows(totals_df.select("id", "amount_through", "amount_total"), expected)


def test_top_n_per_group_matches_pandas(rows):
    top_n_df = top_n_per_group(rows, [desc("amount"), "id"], 3, ["team"])
    assert sorted(collect_rows(top_n_df, "id")) == sorted(
        zip(reference_sorted_amounts(["team"]).head(3).index)
    )


def test_skewed_group_with_ties_is_partitioned_evenly(scattered):
    tied_df = scattered.range(20_000).withColumns(
        {"team": lit("hot"), "amount": lit(7)}
    )
    ranked_df = with_row_number(tied_df, ["amount", "id"], ["team"])
    partition_sizes = [
        size for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 7000


def test_broadcasts_only_within_size_limit(scattered):
    df = make_df(scattered, {"id": "int", "team": "string"}, ROWS)
    counts_df = df.groupBy("team").count()
    hinted_df = broadcast_if_small(counts_df)
    unhinted_df = broadcast_if_small(counts_df, limit_bytes=100)
    assert "broadcast" in get_query_plan(hinted_df, "extended")
    assert "broadcast" not in get_query_plan(unhinted_df, "extended")
    assert_same_rows(
        join_null_safe(df, hinted_df, ["team"]),
        join_null_safe(df, unhinted_df, ["team"]),
    )
    assert join_null_safe(df, unhinted_df, ["team"]).count() == len(ROWS)


def test_running_totals_use_one_task_per_range_partition(scattered):
    totals_df = with_running_totals(scattered.range(20_000), ["id"], ["id"])
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("id_through"))
        .collect()
    )
    assert (
        len(partition_stats) == 4 and max(size for _, size, _ in partition_stats) < 7000
    )
