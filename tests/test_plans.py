"""Test query plan properties required at scale, including plans upstream of checkpoints."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from bookvalue.operators.ordering import with_running_totals
from tests.comparison import get_query_plan


@pytest.fixture
def whole_plan(spark, monkeypatch):
    """Return a function that combines a DataFrame's plan with all plans checkpointed in the test."""
    df_class = type(spark.range(0))
    checkpointed_plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        checkpointed_plans.append(get_query_plan(df, "simple"))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return lambda result_df: "".join(
        [*checkpointed_plans, get_query_plan(result_df, "simple")]
    )


def test_running_totals_hash_partition_only_aggregates(scattered, whole_plan):
    df = scattered.range(1000).withColumn("team", col("id") % 3)
    plan = whole_plan(with_running_totals(df, [desc("id")], ["id"], ["team"]))
    assert plan.count("Exchange rangepartitioning") == 1
    hash_exchange_inputs = re.findall(r"Exchange hashpartitioning.*\n\W*(\w+)", plan)
    assert set(hash_exchange_inputs) == {"HashAggregate"}
