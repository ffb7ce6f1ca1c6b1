import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string
from bookvalue.functions.draws import standard_normal, uniform
from bookvalue.functions.numeric import clip, finite_or_null, sum_money, round_half_even
from bookvalue.functions.periods import half_year_start, period_start
from bookvalue.functions.text import contains_text, parse_decimal, parse_integer
from tests.comparison import collect_rows
from tests.samples import at, make_df


@pytest.fixture
def apply(spark):
    def evaluate(expression, dtype, values):
        df = make_df(spark, {"x": dtype}, [{"x": value} for value in values])
        return [result for (result,) in collect_rows(df.select(expression))]

    return evaluate


def test_round_half_even_matches_numpy(apply):
    amounts = np.arange(-2000, 2000) / 200
    assert apply(round_half_even("x", 2), "double", amounts) == list(amounts.round(2))


def test_clip_preserves_nulls(apply):
    values = [-1.0, 0.5, 2.0, None, math.nan, math.inf, -math.inf]
    assert apply(clip(finite_or_null("x"), 0.0, 1.0), "double", values) == [
        0,
        0.5,
        1,
        *[None] * 4,
    ]


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    totals = {
        spark.range(0, 10_000, 1, num_partitions)
        .agg(sum_money(col("id") / 100))
        .first()[0]
        for num_partitions in (1, 7, 50)
    }
    assert totals == {499_950.0}


def test_parse_decimal_accepts_only_finite_decimals(apply):
    valid_cases = {".75": 0.75, "+420": 420, "1.5E3": 1500, "  -3. ": -3}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1,204.50",
        "71%",
        "12f",
        "1e999",
        "0x10",
        "1\n",
        ".",
        None,
    ]
    assert apply(parse_decimal("x"), "string", valid_cases) == list(
        valid_cases.values()
    )
    assert set(apply(parse_decimal("x"), "string", invalid_inputs)) == {None}


def test_parse_integer_accepts_only_32_bit_integers(apply):
    texts = ["+007", "-2147483648", "2147483648", " 1", "1.0"]
    assert apply(parse_integer("x"), "string", texts) == [7, -(2**31), None, None, None]


def test_contains_text_is_literal_and_case_insensitive(apply):
    ids = ["MIG_Ü1", "mig_ü2", "migxü3"]
    assert apply(contains_text("x", "G_ü"), "string", ids) == [True, True, False]


def test_periods_start_at_midnight_utc(apply):
    timestamps = [
        at("2024-06-30T23:59:59.999999"),
        at("2024-07-01"),
        at("1969-12-31T23:59:59.5"),
    ]
    week_starts = [date(2024, 6, 24), date(2024, 7, 1), date(1969, 12, 29)]
    half_year_starts = [date(2024, 1, 1), date(2024, 7, 1), date(1969, 7, 1)]
    assert apply(period_start("x", "week"), "timestamp", timestamps) == week_starts
    assert apply(half_year_start("x"), "timestamp", timestamps) == half_year_starts


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    key = format_string("K%010d", "id")
    draws = [
        standard_normal(key, 42, "a"),
        uniform(key, 42, "b"),
        uniform(key, 43, "b"),
    ]
    normal, first_uniform, second_uniform = np.array(
        collect_rows(spark.range(40_000).select(draws))
    ).T
    assert (normal.mean(), normal.std()) == pytest.approx((0, 1), abs=0.02)
    assert (first_uniform.mean(), first_uniform.std()) == pytest.approx(
        (0.5, 12**-0.5), abs=0.01
    )
    assert np.corrcoef([normal, first_uniform, second_uniform]) == pytest.approx(
        np.eye(3), abs=0.02
    )
