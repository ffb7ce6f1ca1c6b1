"""Compute corpus-wide counts and join them back to documents without a row per word.

Several operators need the corpus frequency of each shingle or n-gram in a document. An aggregate
plus a join would take two shuffles of one row per word. Instead, documents are hash-partitioned
into blocks of a few megabytes. Each block pre-aggregates its keys and sends them as packed requests
to buckets chosen by hash range. Each bucket sums the counts from all blocks and returns the totals
in request order, so keys are shuffled only once. A hot key costs just one entry per block.

Keys are never truncated, so the counts do not depend on the number of blocks. They are
delta-encoded; the top two bytes of a delta are nearly always 0 and compress well.

Block assignment depends only on the ids, so task retries produce the same requests and responses.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from bookvalue.llm.arrays import to_binary_column, from_binary_column, run_bounds
from bookvalue.llm.corpus import text_bytes
from bookvalue.operators.joins import union_all

BLOCK_BYTES = 4 << 20
# Per-row overhead on top of the text size, so that short texts do not overfill a block.
_ROW_BYTES = 64
# Counts are encoded as one byte; this sentinel means the count is in the 64-bit ``large`` column.
_COUNT_OVERFLOW = 255
_RESPONSE_SCHEMA = "block long, bucket long, small binary, large binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, low binary, middle binary, high binary"


class DocumentBlock(NamedTuple):
    """A block of documents sorted by id. ``rows`` holds all of their columns."""

    ids: np.ndarray
    texts: list[bytes]
    rows: pa.Table


class KeyCounts(NamedTuple):
    """Distinct 64-bit hashes in ascending order, each with a row of counts."""

    keys: np.ndarray
    counts: np.ndarray


def count_keys(keys: np.ndarray, *weights: np.ndarray) -> KeyCounts:
    """Count the occurrences of each key or, if weights are given, sum each weight array by key."""
    if not weights:
        unique_keys, counts = np.unique(keys, return_counts=True)
        return KeyCounts(unique_keys, counts[:, None])
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return KeyCounts(unique_keys, _sum_by_group(group_ids, weights))


def lookup_totals(keys: np.ndarray, totals: np.ndarray, columns: int = 1) -> np.ndarray:
    """Return corpus totals for the keys the block counted, with shape ``(columns, len(keys))``."""
    return totals.reshape(-1, columns)[np.unique(keys, return_inverse=True)[1]].T


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents partitioned into ``count`` blocks, with the responses of each counting pass."""

    docs: DataFrame
    count: int
    answers: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, docs: DataFrame, n_docs: int, n_bytes: int) -> Self:
        """Create a blocked corpus sized by document count and text bytes. Ids must be unique."""
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            docs, max(partitions, (n_bytes + n_docs * _ROW_BYTES) // BLOCK_BYTES + 1)
        )

    def block_of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.count)).alias("block")

    def counted(self, count_fn: Callable[..., KeyCounts]) -> Self:
        """Add a counting pass that sums ``count_fn(block, *previous_totals)`` over all blocks."""
        n_buckets = self.count
        pass_index = len(self.answers)
        requests = self.apply(
            lambda block, *totals: _build_count_requests(
                block.rows, count_fn(block, *totals), n_buckets
            ),
            _REQUEST_SCHEMA,
        )
        responses = requests.groupBy("bucket").applyInArrow(
            lambda group: _build_count_responses(group), _RESPONSE_SCHEMA
        )
        return replace(
            self,
            answers=(*self.answers, responses.withColumn("tally", lit(pass_index))),
        )

    def apply(self, block_fn: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Run ``block_fn(block, *totals)`` on each block, with a totals array per counting pass."""
        n_passes = len(self.answers)

        def apply_with_totals(rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            by_pass = (
                responses.filter(responses["tally"].to_numpy() == n)
                for n in range(n_passes)
            )
            return block_fn(_to_block(rows), *map(_unpack_counts, by_pass))

        casts = {"doc_id": col("doc_id").cast("long"), "text": text_bytes()}
        blocks = (
            self.docs.withColumns(casts)
            .select("*", self.block_of("doc_id"))
            .groupBy("block")
        )
        if not n_passes:
            return blocks.applyInArrow(lambda rows: block_fn(_to_block(rows)), schema)
        cogrouped = blocks.cogroup(union_all(self.answers).groupBy("block"))
        return cogrouped.applyInArrow(apply_with_totals, schema)


def _to_block(rows: pa.Table) -> DocumentBlock:
    rows = rows.sort_by("doc_id")
    return DocumentBlock(rows["doc_id"].to_numpy(), rows["text"].to_pylist(), rows)


def _build_count_requests(
    block_rows: pa.Table, key_counts: KeyCounts, n_buckets: int
) -> pa.Table:
    """Bucket keys by their top bits and build one row per bucket, delta-encoded from 0."""
    bucket_ids = ((key_counts.keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
    bounds = run_bounds(bucket_ids)
    deltas = key_counts.keys - np.roll(key_counts.keys, 1)
    deltas[bounds[:-1]] = key_counts.keys[bounds[:-1]]
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block_rows["block"][0].as_py()),
            "bucket": bucket_ids[bounds[:-1]],
            **_pack_counts(key_counts.counts, bounds),
            "low": to_binary_column(deltas.astype(np.uint32), bounds),
            "middle": to_binary_column((deltas >> 32).astype(np.uint16), bounds),
            "high": to_binary_column((deltas >> 48).astype(np.uint16), bounds),
        }
    )


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, ...]:
    """Decode requests into keys, counts by column and row bounds."""
    low, bounds = from_binary_column(requests["low"], np.uint32)
    middle = from_binary_column(requests["middle"], np.uint16)[0].astype(np.uint64)
    high = from_binary_column(requests["high"], np.uint16)[0].astype(np.uint64)
    deltas = high << 48 | middle << 32 | low
    keys = np.cumsum(deltas)
    keys -= np.repeat(keys[bounds[:-1]] - deltas[bounds[:-1]], np.diff(bounds))
    return keys, _unpack_counts(requests).reshape(len(keys), -1).T, bounds


def _build_count_responses(requests: pa.Table) -> pa.Table:
    keys, counts, bounds = _unpack_requests(requests)
    group_ids = np.unique(keys, return_inverse=True)[1]
    id_columns = {name: requests[name] for name in ("block", "bucket")}
    return pa.table(
        id_columns | _pack_counts(_sum_by_group(group_ids, counts)[group_ids], bounds)
    )


def _sum_by_group(
    group_ids: np.ndarray, weights: np.ndarray | tuple[np.ndarray, ...]
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, weight).astype(np.int64) for weight in weights]
    )


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    flat = counts.ravel()
    bounds = bounds * counts.shape[1]
    overflow_indices = np.flatnonzero(flat >= _COUNT_OVERFLOW)
    return {
        "small": to_binary_column(
            np.minimum(flat, _COUNT_OVERFLOW).astype(np.uint8), bounds
        ),
        "large": to_binary_column(
            flat[overflow_indices], np.searchsorted(overflow_indices, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = from_binary_column(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = from_binary_column(rows["large"], np.int64)[0]
    return counts
