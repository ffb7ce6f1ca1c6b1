"""Operations on arrays of text spans, which are zero-based, half-open ``[start, end)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from bookvalue.llm.corpus import bind_once, unique_column_name
from bookvalue.operators.joins import broadcast_if_small

SPAN_SCHEMA = "doc_id long, start int, end int"
_MAX_OFFSET = 2**31 - 1


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into sorted, maximal spans.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """

    def merge_overlaps(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    endpoints = [
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    ]
    return bind_once(struct(*endpoints), merge_overlaps)


def complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps around merged spans in a text of length ``size``; the first and last may be empty."""
    starts = concat(array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], array(size)), _span)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def with_removals(
    docs: DataFrame, repeats: DataFrame, duplicates: DataFrame
) -> tuple[DataFrame, str]:
    """Add the column that :func:`resolve_removals` reads; return the DataFrame and the column name.

    ``repeats`` has one row per span. ``duplicates`` lists the exact duplicates of earlier documents.
    """
    removals_col = unique_column_name(docs, "removals")
    full_doc_spans = duplicates.select("doc_id", lit(0), lit(_MAX_OFFSET))
    removals = (
        repeats.union(full_doc_spans)
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
        .select(
            struct("doc_id", merge_spans(col("spans")).alias("spans")).alias(
                removals_col
            )
        )
    )
    join_condition = col("doc_id") == col(removals_col)["doc_id"]
    return docs.join(broadcast_if_small(removals), join_condition, "left"), removals_col


def resolve_removals(removals_col: str, size: Column, min_length: int) -> Column:
    """Return the spans to remove, clipped to ``size``; empty if the text is too short for a repeat."""
    spans = col(removals_col)["spans"]

    def clip_spans(limit: Column) -> Column:
        clipped = transform(
            spans, lambda span: _span(span["start"], least(span["end"], limit))
        )
        return coalesce(when(limit >= min_length, clipped), array())

    return bind_once(size, clip_spans)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
