"""Find the minimum integer loan values that give each loan a target share of recommendations.

Raising one loan's value never increases the other's share, so if any balanced pair exists, one of
them is minimal in both values. The customer data is read once. Each later pass aggregates counts
by integer value and collects only two numbers to the driver.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log2,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
)

from bookvalue.assumptions import (
    HOUSING_LOAN,
    PERSONAL_LOAN,
    TERM_DEPOSIT,
    ProductValues,
)
from bookvalue.functions.numeric import or_zero
from bookvalue.functions.records import build_struct
from bookvalue.operators.joins import broadcast_if_small
from bookvalue.operators.offer_reports import offer_mix
from bookvalue.operators.offers import (
    expected_values,
    offerable_propensity,
    sale_values,
    with_offers,
)
from bookvalue.operators.ordering import cumulative_frame, with_running_totals
from bookvalue.sources.scratch import materialize

# (housing loan value, personal loan value)
Pair = tuple[float, float]
# Key of a value pair for one loan: the loan type, its value and the other loan's value.
_PAIR_COLUMNS = ("is_housing", "value", "other")
# Beyond this relative difference, comparing ratios agrees with comparing floating-point products.
_ROUNDING_TOLERANCE = 1e-15


def balanced_mix(
    scores: DataFrame,
    values: ProductValues = ProductValues(),
    min_share_pct: int = 30,
    max_value: int = 100_000,
) -> DataFrame:
    """Count customers per product at the values from :func:`find_min_balanced_values`.

    The result is empty if no balanced pair exists.
    """
    pair = find_min_balanced_values(scores, values, min_share_pct, max_value)
    housing, personal = pair or (0, 0)
    balanced_values = replace(values, housing_value=housing, personal_value=personal)
    mix_df = offer_mix(with_offers(scores, balanced_values)).filter(
        lit(pair is not None)
    )
    return mix_df.select(
        "product",
        lit(housing).alias("housing_value"),
        lit(personal).alias("personal_value"),
        "customers",
    )


def find_min_balanced_values(
    scores: DataFrame,
    values: ProductValues = ProductValues(),
    min_share_pct: int = 30,
    max_value: int = 100_000,
    max_iterations: int = 12,
) -> Pair | None:
    """Find the minimum values making each loan the best offer for ``min_share_pct`` of customers.

    Uses fixed-point iteration from (1, 1): each loan takes the minimum value that reaches the
    target share given the other's previous value. This usually converges in a few iterations. When
    both loans need the same customers it can advance just one euro at a time, so after
    ``max_iterations`` it falls back to an exact search with a fixed number of passes.
    """
    min_customers = -(-scores.count() * min_share_pct // 100)
    if not min_customers:
        return None
    solver = _LoanValueSolver(
        _aggregate_loan_candidates(scores, values, max_value), min_customers, max_value
    )
    pair = (1, 1)
    for _ in range(max_iterations):
        next_pair = solver.replies_to(pair)
        if next_pair == pair:
            return pair
        if math.inf in next_pair:
            return None
        pair = next_pair
    return solver.lowest_pair_near(*solver.deciding_ratios())


def _select_by_loan_type(housing: object, personal: object) -> Column:
    return when(col("is_housing"), housing).otherwise(personal)


def _beats_competing_offer(
    value: Column, competing_ev: Column, wins_ties: Column
) -> Column:
    loan_ev = col("own") * value
    return (
        competing_ev.isNull()
        | (loan_ev > competing_ev)
        | (wins_ties & (loan_ev == competing_ev))
    )


def _min_winning_value(
    competing_ev: Column, wins_ties: Column, max_value: int
) -> Column:
    """Return the minimum integer loan value that beats a competing expected value.

    The result exceeds ``max_value`` if no value in range does. The quotient is only a starting
    estimate: candidates are checked by multiplication, so rounding matches offer selection.
    """
    quotient = least(or_zero(try_divide(competing_ev, "own")), lit(max_value))
    start = greatest(floor(quotient), lit(1))
    candidates = [
        when(
            _beats_competing_offer(start + step, competing_ev, wins_ties), start + step
        )
        for step in range(3)
    ]
    return coalesce(*candidates, lit(max_value + 1))


def _aggregate_loan_candidates(
    scores: DataFrame, values: ProductValues, max_value: int
) -> DataFrame:
    """Count eligible ``customers`` per loan, grouped by the inputs that determine the best offer.

    ``own`` is the propensity for that loan and ``rival`` the propensity for the other. ``entry``
    is the minimum value at which the loan's expected value exceeds the term deposit's.
    """
    housing = offerable_propensity(HOUSING_LOAN)
    personal = offerable_propensity(PERSONAL_LOAN)
    loans = array(
        build_struct(is_housing=True, own=housing, rival=personal),
        build_struct(is_housing=False, own=personal, rival=housing),
    )
    deposit_ev = expected_values(sale_values(values))[TERM_DEPOSIT]
    return materialize(
        scores.select(deposit_ev.alias("deposit"), inline(loans))
        .filter(isnotnull("own"))
        .withColumn("entry", _min_winning_value(col("deposit"), lit(False), max_value))
        .groupBy("is_housing", "own", "rival", "entry")
        .agg(count("*").alias("customers"))
    )


@dataclass(frozen=True)
class _LoanValueSolver:
    """Solver for values that make each loan the best offer for at least ``needed`` customers."""

    contenders: DataFrame
    needed: int
    max_value: int

    def replies_to(self, pair: Pair) -> Pair:
        """Return each loan's minimum sufficient value, holding the other loan's value fixed."""
        housing, personal = pair
        competing_ev = col("rival") * _select_by_loan_type(personal, housing)
        required_value = greatest(
            "entry", _min_winning_value(competing_ev, col("is_housing"), self.max_value)
        )
        return self._sufficient(self.contenders, required_value)

    def deciding_ratios(self) -> Pair:
        """Binary search for bounds on the housing/personal ratio at which neither loan has slack.

        A ratio determines which loan each customer prefers, and therefore the value each loan
        needs to beat the term deposit. A balanced pair whose ratio is well above the result stays
        balanced with a lower housing value, and one well below it with a lower personal value.
        """
        low = 1 / self.max_value
        high = float(self.max_value)
        while high / low > 1 + 1 / self.max_value:
            ratio = math.sqrt(low * high)
            competing_ev = col("rival") * _select_by_loan_type(1.0, ratio)
            is_preferred = _beats_competing_offer(
                _select_by_loan_type(ratio, 1.0), competing_ev, col("is_housing")
            )
            housing, personal = self._sufficient(
                self.contenders.filter(is_preferred), col("entry")
            )
            low, high = (ratio, high) if housing > ratio * personal else (low, ratio)
        return low * (1 - 1e-9), high * (1 + 1e-9)

    def lowest_pair_near(self, low: float, high: float) -> Pair | None:
        """Return the minimum balanced pair within one euro of a narrow ratio range, if any."""
        value = col("value")
        min_other = floor(_select_by_loan_type(1 / high, low) * (value - 1)) + 1
        max_other = least(
            ceil(_select_by_loan_type(1 / low, high) * value), lit(self.max_value)
        )
        pairs_df = (
            self.contenders.sparkSession.range(1, self.max_value + 1)
            .select(
                explode(lit([True, False])).alias("is_housing"),
                col("id").alias("value"),
            )
            .filter(min_other <= max_other)
            .withColumn("other", explode(sequence(min_other, max_other)))
            .withColumn("hurdle", col("other") / value)
        )
        candidates_df = self.contenders.withColumn("leaning", _propensity_ratio())
        min_pair = (
            _count_clear_wins(candidates_df, pairs_df, self.max_value)
            .union(
                _count_borderline_wins(
                    candidates_df.filter(~_is_power_of_two_ratio()), pairs_df
                )
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("customers").alias("won"))
            .filter(col("won") >= self.needed)
            .groupBy(
                _select_by_loan_type(
                    array("value", "other"), array("other", "value")
                ).alias("pair")
            )
            .count()
            .filter(col("count") == 2)
            .agg(F.min("pair"))
            .first()[0]
        )
        return tuple(min_pair) if min_pair else None

    def _sufficient(self, candidates_df: DataFrame, required_value: Column) -> Pair:
        """Return each loan's minimum value that wins ``needed`` customers, or infinity if none."""
        sufficient_value = when(col("won") >= self.needed, col("value"))
        min_values = dict(
            candidates_df.groupBy("is_housing", required_value.alias("value"))
            .agg(F.sum("customers").alias("customers"))
            .withColumn("won", _cumulative_wins_by_value())
            .groupBy("is_housing")
            .agg(F.min(sufficient_value).alias("lowest"))
            .filter(col("lowest") <= self.max_value)
            .collect()
        )
        return min_values.get(True, math.inf), min_values.get(False, math.inf)


def _cumulative_wins_by_value() -> Column:
    """Return the running customer count per loan, ordered by integer value.

    Each window partition holds at most about ``max_value`` rows.
    """
    return F.sum("customers").over(
        cumulative_frame(Window.partitionBy("is_housing").orderBy("value"))
    )


def _is_power_of_two_ratio() -> Column:
    """Check whether ``own / rival`` is a power of two, so both products round identically."""
    nearest_power = F.pow(2.0, rint(log2(try_divide("own", "rival"))))
    return col("own").eqNullSafe(col("rival") * nearest_power)


def _propensity_ratio() -> Column:
    """Return ``own / rival``; a customer prefers the loan when this exceeds a pair's ``hurdle``.

    Where the expected values tie exactly, the ratio is nudged towards the tie-break winner.
    """
    own, rival = col("own"), col("rival")
    ratio = try_divide(own, rival)
    tie_break = _select_by_loan_type(
        1 + 4 * _ROUNDING_TOLERANCE, 1 - 4 * _ROUNDING_TOLERANCE
    )
    fallback_ratio = when(
        _beats_competing_offer(lit(1), rival, col("is_housing")), math.inf
    ).otherwise(0.0)
    return coalesce(
        ratio * when(_is_power_of_two_ratio(), tie_break).otherwise(1), fallback_ratio
    )


def _count_clear_wins(
    candidates_df: DataFrame, pairs_df: DataFrame, max_value: int
) -> DataFrame:
    """Return partial counts, per pair, of the customers won by more than the rounding tolerance.

    A customer counts if ``entry <= value`` and their propensity ratio clearly exceeds ``hurdle``.
    As in a Fenwick tree, the range of ``entry`` is split into aligned blocks, one per set bit of
    ``value + 1``. Within each block, candidates and pairs are sorted together by ratio, and a
    running total gives each pair the number of customers that precede it.
    """

    def explode_block_ids(number: Column, bit: int) -> Column:
        prefixes = [
            shiftright(number, level) for level in range((max_value + 1).bit_length())
        ]
        block_ids = [
            when(n % 2 == bit, (n - bit) * len(prefixes) + level)
            for level, n in enumerate(prefixes)
        ]
        return explode(array(*block_ids)).alias("block")

    block_keys = ["is_housing", "block"]
    block_counts_df = materialize(
        candidates_df.select("*", explode_block_ids(col("entry"), 0))
        .filter(isnotnull("block"))
        .groupBy(*block_keys, "leaning")
        .agg(F.sum("customers").alias("customers"))
    )
    threshold = (col("hurdle") * (1 + _ROUNDING_TOLERANCE)).alias("leaning")
    max_ratios_df = broadcast_if_small(
        block_counts_df.groupBy(block_keys).agg(F.max("leaning").alias("reach"))
    )
    queries_df = (
        pairs_df.select(
            *_PAIR_COLUMNS,
            threshold,
            lit(0).alias("customers"),
            explode_block_ids(col("value") + 1, 1),
        )
        .join(max_ratios_df, block_keys)
        .filter(col("leaning") < col("reach"))
    )
    order_by = [desc("leaning"), "customers", "value", "other"]
    combined_df = queries_df.drop("reach").unionByName(
        block_counts_df, allowMissingColumns=True
    )
    wins_df = with_running_totals(
        combined_df, order_by, ["customers"], block_keys
    ).filter(isnotnull("value"))
    return wins_df.select(*_PAIR_COLUMNS, col("customers_through").alias("customers"))


def _count_borderline_wins(candidates_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return partial counts, per pair, of the customers won within the rounding tolerance.

    Their propensity ratio is too close to ``hurdle`` to decide, so expected values are compared.
    """
    low, high = (col("hurdle") * (1 + sign * _ROUNDING_TOLERANCE) for sign in (-1, 1))

    def ratio_bucket(ratio: Column) -> Column:
        return rint(log(ratio) * 1e11)

    return (
        pairs_df.withColumn(
            "digits",
            explode(array_distinct(array(ratio_bucket(low), ratio_bucket(high)))),
        )
        .join(
            candidates_df.withColumn("digits", ratio_bucket(col("leaning"))),
            ["is_housing", "digits"],
        )
        .filter(col("leaning").between(low, high) & (col("entry") <= col("value")))
        .filter(
            _beats_competing_offer(
                col("value"), col("rival") * col("other"), col("is_housing")
            )
        )
        .select(*_PAIR_COLUMNS, "customers")
    )
