"""Mix sources to target weights using capped water-filling.

A word budget is allocated to the sources by weight. Each source is capped at ``max_epochs`` times
its size, and any shortfall is redistributed to the others, again by weight, until every target is
feasible. A source then contributes all its documents once per whole epoch, plus a seeded sample for
the fractional epoch. Sources are never collected to the driver, so there may be any number of
them, and texts are never sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from bookvalue.llm.corpus import unique_column_name, word_count
from bookvalue.operators.joins import broadcast_if_small, join_null_safe
from bookvalue.operators.ordering import with_row_number, with_running_totals
from bookvalue.sources.scratch import materialize


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for a null text)."""
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, null last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")]
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 42,
) -> DataFrame:
    """Build a sampling plan with one row per ``source``.

    The other columns are ``source_size``, ``target``, ``whole_epochs``, ``seed`` and ``last_draw``.

    ``budget`` defaults to the size of the corpus. If it exceeds the sum of the caps, every weighted
    source is set to its cap. Null is treated as a regular source. A source whose weight is missing,
    null or not a positive number gets a target of 0, and multiple weights for a source are summed.

    For the fractional epoch, a source's documents are ordered by a seeded hash of their id and
    sampled up to the cutoff ``last_draw``, where their cumulative size is closest to the remaining
    target. A source therefore misses its target by at most half a document. Rows that share an id,
    including a null one, are either all sampled or all skipped.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    sources = materialize(
        join_null_safe(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            valid_weights.groupBy("source").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            ["source"],
            "left",
        ).fillna({"weight": 0.0})
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = col("source_size") * float(max_epochs)
    target = least(cap, col("weight") * _solve_water_filling(sources, cap, budget))
    targets = sources.withColumn(
        "target", when(col("weight") > 0, target).otherwise(0.0)
    )
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.select(
        "source", "source_size", "target", whole_epochs.alias("whole_epochs")
    )
    plan = join_null_safe(
        targets, _compute_sampling_cutoffs(sizes, targets, seed), ["source"], "left"
    )
    return plan.withColumn("seed", lit(seed))


def compute_mix_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's ``copies`` and words ``taken``, along with its source's size and target."""
    joined, plan_col = _with_plan(sizes, plan)
    copies = _copy_count(col(plan_col))
    return joined.select(
        "doc_id",
        "size",
        f"{plan_col}.source_size",
        f"{plan_col}.target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row once per planned copy, numbered from 1 in a new or replaced ``epoch`` column."""
    joined, plan_col = _with_plan(docs, plan)
    copies = _copy_count(col(plan_col))
    epochs = when(copies > 0, sequence(lit(1), copies))
    return joined.withColumn("epoch", explode(epochs)).drop(plan_col)


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the water level: the words per unit of weight allocated to sources below their cap.

    Each iteration caps the sources that the level has reached and divides the remaining budget
    among the others. The level only increases, and has converged once no further source is capped.
    """
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight"))))
            .first()
        )
        if uncapped_weight is None:
            return float("inf")
        next_level = (budget - (capped_words or 0.0)) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _compute_sampling_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    remainder = col("target") - col("whole_epochs") * col("source_size")
    remaining_targets = targets.select("source", remainder.alias("rest")).filter(
        "rest > 0"
    )
    sizes_by_hash = (
        join_null_safe(sizes, broadcast_if_small(remaining_targets), ["source"])
        .groupBy("source", "rest", _sampling_hash(lit(seed)).alias("draw"))
        .agg(F.sum("size").alias("size"))
    )
    return (
        with_running_totals(sizes_by_hash, ["draw"], ["size"], by=["source"])
        .filter(col("size_through") - col("size") / 2 < col("rest"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_draw"))
    )


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed.cast("long"), col("doc_id").cast("long"))


def _with_plan(df: DataFrame, plan: DataFrame) -> tuple[DataFrame, str]:
    """Join each row to its source's plan as a struct column; return the result and column name."""
    plan_col = unique_column_name(df, "plan")
    nested_plan = broadcast_if_small(plan.select(struct("*").alias(plan_col)))
    return (
        df.join(nested_plan, col("source").eqNullSafe(col(plan_col)["source"])),
        plan_col,
    )


def _copy_count(plan: Column) -> Column:
    is_sampled = coalesce(_sampling_hash(plan["seed"]) <= plan["last_draw"], lit(False))
    return plan["whole_epochs"] + is_sampled.cast("long")
