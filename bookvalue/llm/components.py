"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for long chains. High-degree nodes
cause skew in only two places: a min aggregate, which is partially aggregated before the shuffle,
and a join, where adaptive query execution splits skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from bookvalue.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``pairs`` has two id columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_leaf", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees.filter("is_leaf = 1 AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Materialize because AQE cannot split a skewed join that shares a stage with an aggregate.
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(_min_neighbours(edges), "node")
        .select(new_node.alias("node"), col("least").alias("root"))
        .distinct()
    )
