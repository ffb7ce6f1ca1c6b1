"""Tests for source mixing: hand-computed targets and how closely sampling meets them."""

from collections import Counter, defaultdict

import pytest

from bookvalue.llm import queries
from bookvalue.llm.mixing import (
    cyclic_weights,
    document_sizes,
    compute_mix_counts,
    mix_documents,
    plan_mix,
)
from tests.llm.corpora import make_partitioned_df, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2


@pytest.fixture(scope="module")
def sizes(scattered):
    """Return document sizes for four sources totalling 10, 100, 890 and 0 words."""
    sources = ["tiny"] + ["small"] * 10 + [None] * 89
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    rows += [(100, None, "void"), (101, " \n", "void")]
    return document_sizes(make_partitioned_df(scattered, rows, DOCUMENTS_SCHEMA))


@pytest.mark.parametrize(
    "weights, budget, targets",
    [
        # The second source only exceeds its cap after the first one's excess is redistributed.
        ([5, 2, 1, 1], None, [30, 300, 670, 0]),
        ([1, 1, 2, 9], 100, [25, 25, 50, 0]),
        ([1, 1, 1, 1], 9_000, [30, 300, 2_670, 0]),
        ([float("nan"), -1, 1, None], 445, [0, 0, 445, 0]),
        ([1, 1, 1, 1], 0, [0, 0, 0, 0]),
    ],
)
def test_allocates_budget_by_weight_up_to_source_caps(
    scattered, sizes, weights, budget, targets
):
    sources = ["tiny", "small", None, "void"]
    weight_rows = [
        (source, weight and float(weight)) for source, weight in zip(sources, weights)
    ]
    rows = compute_mix_counts(
        sizes,
        plan_mix(
            sizes, make_partitioned_df(scattered, weight_rows, WEIGHTS_SCHEMA), budget
        ),
    ).collect()
    assert {row.source: row.target for row in rows} == dict(zip(sources, targets))
    assert len(rows) == 102
    assert_near_targets(rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_partitioned_df(
        spark, [(name,) for name in ["b", None, "é", "B", "a", "a"]], "source string"
    )
    weights = dict(cyclic_weights(sources_df, (5, 2, 1)).collect())
    assert weights == {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}


def test_sampling_depends_on_seed_and_not_partitioning(sizes):
    def get_copy_counts(sizes_df, seed):
        plan = plan_mix(sizes_df, cyclic_weights(sizes_df, (1,)), seed=seed)
        return dict(
            compute_mix_counts(sizes_df, plan).select("doc_id", "copies").collect()
        )

    assert (
        get_copy_counts(sizes.repartition(5), 1)
        == get_copy_counts(sizes, 1)
        != get_copy_counts(sizes, 2)
    )


def test_mix_of_sample_documents_meets_targets(spark, medium_tables):
    rows = queries.source_mix(spark, medium_tables).collect()
    assert_near_targets(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))


def test_mix_emits_one_row_per_copy_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "d " * 20_000, "unweighted"),
    ]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_documents(
        docs_df,
        plan_mix(
            document_sizes(docs_df),
            make_partitioned_df(spark, [("x", 1.0)], WEIGHTS_SCHEMA),
        ),
    )
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    copy_counts = Counter((row.doc_id, row.epoch) for row in mixed_df.collect())
    assert copy_counts == Counter(
        (doc_id, epoch) for doc_id in (1, 1, None) for epoch in (1, 2, 3)
    )


def test_handles_empty_input(spark):
    sizes_df = document_sizes(make_partitioned_df(spark, [], DOCUMENTS_SCHEMA))
    assert (
        compute_mix_counts(sizes_df, queries.standard_mix_plan(sizes_df)).collect()
        == []
    )
