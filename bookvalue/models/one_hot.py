"""Sparse one-hot encoding with the vocabulary stored as a table, for use by external models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
)

from bookvalue.models.features import FeatureSet
from bookvalue.operators.joins import broadcast_if_small
from bookvalue.operators.ordering import with_row_number


def learn_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each distinct non-null value a zero-based index, ordered by column position, then value."""
    entries = (
        df.select(posexplode(array(*columns)).alias("column_no", "value"))
        .filter(isnotnull("value"))
        .distinct()
    )
    return with_row_number(entries, ["column_no", "value"]).select(
        get(lit(list(columns)), "column_no").alias("column_name"),
        "value",
        (col("position") - 1).cast("int").alias("slot"),
    )


def encode(df: DataFrame, features: FeatureSet, vocabulary: DataFrame) -> DataFrame:
    """Encode each labelled contact as one-hot indices (``hot_slots``) and ``numeric_features``.

    Null and unseen categories produce no index.
    """
    lookup = broadcast_if_small(vocabulary)
    slot_cols = {name: f"{name}_slot" for name in features.categorical}
    for name, slot_col in slot_cols.items():
        entries = lookup.filter(col("column_name") == name)
        df = df.join(entries.select("value", "slot").toDF(name, slot_col), name, "left")
    hot_slots = array_remove(
        array(*(coalesce(slot_col, lit(-1)) for slot_col in slot_cols.values())), -1
    )
    return df.select(
        "contact_id",
        col(features.product.key).alias("label"),
        sort_array(hot_slots).alias("hot_slots"),
        vocabulary.agg(count("*").cast("int")).scalar().alias("slot_count"),
        array(*features.numeric).cast("array<double>").alias("numeric_features"),
    )
