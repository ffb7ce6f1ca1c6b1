"""Exact similarity search of query passages against all earlier ones, using prefix filtering.

A passage that meets the similarity threshold lacks only a few of the query's tokens, so it must
contain one of the query's rarest tokens (its prefix). Every earlier posting of those tokens is
compared at every alignment, in tiles of bounded size. Three optimizations reduce the work without
losing any matches:

* Tokens that occur only once cannot match. They are masked, and passages with too many are skipped.
* Postings whose contexts are equal after masking are deduplicated, keeping the earliest.
* Size filter: the more prefix tokens a source lacks, the fewer distinct tokens it may have. This
  avoids comparing passages that only overlap a very common passage with all of its occurrences.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from bookvalue.llm import spans
from bookvalue.llm.arrays import (
    sizes_to_bounds,
    find_consecutive_runs,
    interval_coverage,
    from_binary_column,
    sequence_ids_at,
    chunk_by_size,
    run_bounds,
    concat_ranges,
)
from bookvalue.llm.corpus import checkpoint_and_free_shuffles
from bookvalue.llm.words import Sequences
from bookvalue.operators.joins import broadcast_if_small

# Each row is a run of passages that start at ``first .. last`` and contain the token ``key``.
# Probes can match passages with up to ``most`` distinct tokens; postings have at least ``fewest``.
_PROBES_SCHEMA = "key long, doc_id long, first int, last int, most int"
_POSTINGS_SCHEMA = "key long, doc_id long, first int, last int, fewest int"
_GROUP_KEYS = ["key", "fewest"]
_TILE_KEYS = [*_GROUP_KEYS, "row", "column"]
_CHUNK_TOKENS = 1 << 16
# Prevents floating-point error from rejecting values that are exactly on a bound.
_TOLERANCE = 1e-9


class SearchSettings(NamedTuple):
    """Passage length in ``words`` and tokens (``width``), Jaccard threshold, and runs per tile side."""

    words: int
    width: int
    threshold: float
    tile_runs: int


def build_search_keys(
    search: SearchSettings, tokens: Sequences, counts: np.ndarray
) -> np.ndarray:
    """Return keys that sort rarer tokens first, with 0 for tokens that cannot be part of a match."""
    starts = _find_candidate_starts(search, counts > 1, tokens.bounds)
    can_match = (counts > 1) & (
        interval_coverage(starts, starts + search.width, len(counts)) > 0
    )
    count_exponent = np.frexp(counts)[1].astype(np.uint64)
    return (count_exponent << 58 | tokens.values >> 6) * can_match


def find_repeated_spans(
    passages: DataFrame, doc_keys: DataFrame, search: SearchSettings
) -> DataFrame:
    """Find the spans that the query passages share with similar earlier passages in ``doc_keys``.

    ``doc_keys`` has ``doc_id`` and the packed ``keys`` from :func:`build_search_keys`. ``passages``
    has ``doc_id`` and two arrays of start position ranges: ``wanted`` (to search for) and
    ``settled`` (already resolved).
    """

    def with_context(runs: DataFrame) -> DataFrame:
        n_tokens = col("last") - col("first") + search.width
        context = substring("keys", 8 * col("first") + 1, 8 * n_tokens)
        return runs.join(doc_keys, "doc_id").withColumn("context", context).drop("keys")

    def count_tiles(count_column: str) -> Column:
        return ceil(col(count_column) / search.tile_runs)

    probes = checkpoint_and_free_shuffles(
        passages.join(doc_keys, "doc_id").mapInArrow(
            partial(_map_chunks, _build_probes, search), _PROBES_SCHEMA
        )
    )
    probe_limits = probes.groupBy("key").agg(
        F.max("most").alias("most"), F.max("doc_id").alias("latest")
    )
    postings = checkpoint_and_free_shuffles(
        doc_keys.mapInArrow(
            partial(_map_chunks, _build_postings, search), _POSTINGS_SCHEMA
        )
        .join(broadcast_if_small(probe_limits), "key")
        .filter("fewest <= most AND doc_id <= latest")
        .transform(with_context)
        .groupBy(*_GROUP_KEYS, "context")
        .agg(F.min(struct("doc_id", "first")).alias("place"))
        .select(*_GROUP_KEYS, "context", "place.*")
    )
    posting_stats = postings.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n_holders"),
        F.min(struct("doc_id", "first")).alias("earliest"),
    )
    latest_source = struct("doc_id", (col("last") - search.words).alias("first"))
    probes = checkpoint_and_free_shuffles(
        probes.join(posting_stats, "key")
        .filter("fewest <= most")
        .filter(col("earliest") <= latest_source)
    )
    grids = broadcast_if_small(
        probes.groupBy(*_GROUP_KEYS, "n_holders")
        .agg(count("*").alias("n_probes"))
        .withColumns(
            {"rows": count_tiles("n_probes"), "columns": count_tiles("n_holders")}
        )
    )
    tiled_runs = _assign_tiles(
        with_context(probes).join(grids, _GROUP_KEYS), True
    ).union(_assign_tiles(postings.join(grids, _GROUP_KEYS), False))
    # Most tiles are tiny, so hash them into buckets and process one bucket per UDF call.
    (n_tiled_runs,) = grids.selectExpr(
        "sum(n_probes * `columns` + n_holders * `rows`)"
    ).first()
    bucket_id = pmod(
        xxhash64(*_TILE_KEYS), lit((n_tiled_runs or 0) // search.tile_runs + 1)
    )
    buckets = tiled_runs.withColumn("bundle", bucket_id).groupBy("bundle")
    return buckets.applyInArrow(
        lambda tiles: _match_tile(search, tiles), spans.SPAN_SCHEMA
    )


def _assign_tiles(runs: DataFrame, is_probe: bool) -> DataFrame:
    """Replicate each probe across one row of its group's tile grid, or each posting down a column."""

    def tile_index(count_column: str, replicate: bool) -> Column:
        if replicate:
            return explode(sequence(lit(0), col(count_column) - 1))
        return pmod(xxhash64("doc_id", "first"), col(count_column))

    tile = tile_index("rows", not is_probe).alias("row"), tile_index(
        "columns", is_probe
    ).alias("column")
    return runs.select(
        *_GROUP_KEYS, *tile, "doc_id", "first", "context", lit(is_probe).alias("probes")
    )


def _map_chunks(
    work: Callable[..., pa.RecordBatch],
    search: SearchSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            np.diff(from_binary_column(batch["keys"], np.uint64)[1]), _CHUNK_TOKENS
        ):
            yield work(search, batch[chunk])


def _find_candidate_starts(
    search: SearchSettings, is_repeated: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the start positions of passages with enough repeated tokens to reach the threshold."""
    prefix_sums = sizes_to_bounds(is_repeated)
    width = search.width
    starts = np.flatnonzero(
        prefix_sums[width:] - prefix_sums[:-width]
        >= search.threshold * width - _TOLERANCE
    )
    return starts[starts + width <= bounds[sequence_ids_at(bounds, starts) + 1]]


def _first_occurrence_starts(keys: np.ndarray, width: int) -> np.ndarray:
    """For each token, return the earliest start of a passage in which no equal token precedes it."""
    starts = np.maximum(np.arange(len(keys)) - width + 1, 0)
    order = np.flatnonzero(keys)
    order = order[np.argsort(keys[order], kind="stable")]
    is_duplicate = keys[order[1:]] == keys[order[:-1]]
    previous = order[:-1][is_duplicate]
    duplicates = order[1:][is_duplicate]
    starts[duplicates] = np.maximum(starts[duplicates], previous + 1)
    return starts


def _build_probes(search: SearchSettings, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build probes for tokens that could be the rarest an unresolved passage shares with a source."""
    width, threshold = search.width, search.threshold
    keys, bounds = from_binary_column(docs["keys"], np.uint64)

    def span_mask(name: str) -> np.ndarray:
        base = np.repeat(
            bounds[:-1], docs[name].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            base + field.to_numpy() for field in docs[name].flatten().flatten()
        )
        return interval_coverage(starts, ends, len(keys)) > 0

    starts = _find_candidate_starts(search, keys > 0, bounds)
    starts = starts[(span_mask("wanted") & ~span_mask("settled"))[starts]]
    sorted_keys = np.sort(sliding_window_view(keys, width)[starts], axis=1)
    is_distinct = np.ones(sorted_keys.shape, bool)
    is_distinct[:, 1:] = (sorted_keys[:, 1:] != sorted_keys[:, :-1]) | (
        sorted_keys[:, 1:] == 0
    )
    n_missing = np.cumsum(is_distinct, axis=1, dtype=np.int32) - 1
    set_sizes = is_distinct.sum(axis=1)
    max_missing = (1 - threshold) * set_sizes[:, None] + _TOLERANCE
    row, column = np.nonzero(
        is_distinct & (sorted_keys > 0) & (n_missing <= max_missing)
    )
    order = np.lexsort((row, sorted_keys[row, column]))
    row, column = row[order], column[order]
    key = sorted_keys[row, column]
    positions = starts[row]
    n_missing = n_missing[row, column]
    max_source_size = (
        (set_sizes[row] - n_missing) / threshold - n_missing + _TOLERANCE
    ).astype(np.int32)

    doc_idx = sequence_ids_at(bounds, positions)
    positions = (positions - bounds[doc_idx]).astype(np.int32)
    run_first, run_last = find_consecutive_runs(
        positions, key, doc_idx, positions // width
    )
    return pa.record_batch(
        {
            "key": key[run_first].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx[run_first]),
            "first": positions[run_first],
            "last": positions[run_last],
            "most": np.maximum.reduceat(max_source_size, run_first),
        }
    )


def _build_postings(search: SearchSettings, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build a posting for each unmasked token, with the range of passages that contain it."""
    width = search.width
    keys, bounds = from_binary_column(docs["keys"], np.uint64)
    set_sizes = interval_coverage(
        _first_occurrence_starts(keys, width), np.arange(len(keys)) + 1, len(keys)
    )
    positions = np.flatnonzero(keys)
    doc_idx = sequence_ids_at(bounds, positions)
    first = np.maximum(positions - width + 1, bounds[doc_idx])
    last = np.minimum(positions, bounds[doc_idx + 1] - width)
    min_set_size = set_sizes[last]
    for offset in range(width - 1):
        min_set_size = np.minimum(
            min_set_size, set_sizes[np.minimum(first + offset, last)]
        )
    return pa.record_batch(
        {
            "key": keys[positions].view(np.int64),
            "doc_id": docs["doc_id"].take(doc_idx),
            "first": (first - bounds[doc_idx]).astype(np.int32),
            "last": (last - bounds[doc_idx]).astype(np.int32),
            "fewest": min_set_size.astype(np.int32),
        }
    )


def _match_tile(search: SearchSettings, tiles: pa.Table) -> pa.Table:
    """Return the spans that each probe passage shares with similar earlier passages in its tile."""
    width = search.width
    tiles = tiles.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "probes")])
    doc_id, first, is_probe = (
        tiles[name].to_numpy() for name in ("doc_id", "first", "probes")
    )
    keys, bounds = from_binary_column(tiles["context"], np.uint64)
    key_ids = np.unique(keys, return_inverse=True)[1]
    distinct_from = _first_occurrence_starts(keys, width)
    set_sizes = interval_coverage(distinct_from, np.arange(len(keys)) + 1, len(keys))
    n_passages = np.diff(bounds) - width + 1
    local_ids = np.zeros(len(keys), np.int32)
    matches = set()
    tile_bounds = run_bounds(*(tiles[name].to_numpy() for name in _TILE_KEYS))
    for tile_start, tile_end in zip(tile_bounds, tile_bounds[1:]):
        postings = slice(tile_start, tile_end - is_probe[tile_start:tile_end].sum())
        source_slice = slice(bounds[tile_start], bounds[postings.stop])
        starts = concat_ranges(
            bounds[postings] - source_slice.start, n_passages[postings]
        )
        source_id = np.repeat(doc_id[postings], n_passages[postings])
        source_pos = concat_ranges(first[postings], n_passages[postings])
        source_size = set_sizes[source_slice][starts]
        for probe in range(postings.stop, tile_end):
            run = slice(*bounds[probe : probe + 2])
            local_ids[key_ids[run]] = np.arange(1, run.stop - run.start + 1) * (
                keys[run] > 0
            )
            probe_tokens = local_ids[key_ids[run]]
            source_tokens = local_ids[key_ids[source_slice]]
            local_ids[key_ids[run]] = 0
            # A source's overlap with the whole run is an upper bound on its overlap with any passage.
            prefix_sums = sizes_to_bounds(source_tokens > 0)
            probe_size = set_sizes[run][: n_passages[probe], None]
            max_overlap = np.minimum(
                prefix_sums[starts + width] - prefix_sums[starts], source_size
            )
            candidates = (
                max_overlap / (probe_size.min() + source_size - max_overlap)
                >= search.threshold
            )
            candidates = np.flatnonzero(candidates & (source_id <= doc_id[probe]))
            if not len(candidates):
                continue
            passages = sliding_window_view(probe_tokens, width)
            probe_sets = _membership_matrix(passages, len(probe_tokens))
            source_sets = _membership_matrix(
                sliding_window_view(source_tokens, width)[starts[candidates]],
                len(probe_tokens),
            )
            overlap = probe_sets @ source_sets.T
            probe_pos = first[probe] + np.arange(len(passages))
            is_similar = (
                overlap / (probe_size + source_size[candidates] - overlap)
                >= search.threshold
            )
            precedes_probe = source_pos[candidates] <= probe_pos[:, None] - search.words
            is_similar &= (source_id[candidates] < doc_id[probe]) | precedes_probe
            is_shared = np.take_along_axis(
                is_similar.astype(np.float32) @ source_sets > 0, passages, axis=1
            )
            endpoints = [
                probe_pos + is_shared.argmax(axis=1),
                probe_pos + search.words - is_shared[:, ::-1].argmax(axis=1),
            ]
            matched_spans = np.column_stack(endpoints)[is_similar.any(axis=1)]
            matches.update((doc_id[probe], *span) for span in matched_spans.tolist())
    doc_id, start, end = np.array(list(matches), np.int64).reshape(-1, 3).T
    return pa.table({"doc_id": doc_id, "start": np.int32(start), "end": np.int32(end)})


def _membership_matrix(passages: np.ndarray, max_token_id: int) -> np.ndarray:
    """Return one multi-hot row per passage, marking its token IDs from 1 to ``max_token_id``."""
    matrix = np.zeros((len(passages), max_token_id + 1), np.float32)
    np.put_along_axis(matrix, passages, 1, axis=1)
    matrix[:, 0] = 0
    return matrix
