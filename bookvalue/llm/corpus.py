"""Shared helpers for document DataFrames: word counts, id handling and exact deduplication."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_count,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

from bookvalue.operators.joins import broadcast_if_small
from bookvalue.operators.ordering import top_n_per_group
from bookvalue.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(name).cast("binary")


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is read per array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and have Spark delete its upstream shuffle files immediately.

    Otherwise these files, which are as large as the corpus, remain until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by id.

    Rows with a null ``doc_id`` cannot be referenced and are dropped. Among rows with the same id,
    the one whose text sorts first is kept, with nulls last. If the ids are already unique, only
    that column is shuffled.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    rank_col = unique_column_name(docs, "rank")
    order_by = [asc_nulls_last("text"), to_json(struct(docs_with_id["*"]))]
    return top_n_per_group(docs_with_id, order_by, 1, ["doc_id"], rank_col).drop(
        rank_col
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, preserving column order."""
    join_key = unique_column_name(docs, "other_id")
    excluded_ids = broadcast_if_small(ids.select(col("doc_id").alias(join_key)))
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")


def with_target_flag(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and an ``is_target`` flag for ids in ``target_ids``."""
    targets = target_ids.select("doc_id").distinct().withColumn("is_target", lit(True))
    flagged = docs.select("doc_id", "text").join(
        broadcast_if_small(targets), "doc_id", "left"
    )
    return flagged.fillna({"is_target": False})


class DeduplicatedTexts(NamedTuple):
    """Distinct ``texts`` (``doc_id``, ``text``) and their ``copies`` (``doc_id``, ``first_id``)."""

    texts: DataFrame
    copies: DataFrame
    n_texts: int
    n_bytes: int


def deduplicate_texts(docs: DataFrame) -> DeduplicatedTexts:
    """Separate out exact duplicates so that large groups of them cannot skew later steps.

    Ids must be unique. The smallest id is kept for each text, and null is treated as empty.
    Only digests are grouped, with partial aggregation before the shuffle.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    digests = materialize(
        texts.select("doc_id", digest, length(text_bytes()).alias("size"))
    )
    groups = materialize(
        digests.groupBy("digest", "size").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("members")
        )
    )
    n_texts, n_bytes = groups.agg(count("*"), F.sum("size")).first()
    duplicates = materialize(
        digests.join(groups.filter("members > 1"), "digest")
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
    )
    return DeduplicatedTexts(
        exclude_ids(texts, duplicates), duplicates, n_texts, n_bytes or 0
    )
