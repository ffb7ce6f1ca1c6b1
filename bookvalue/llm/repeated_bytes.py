"""Exact substring deduplication at the byte level, using sharded suffix arrays.

A window is any ``length`` consecutive bytes of a text. It is a repeat if an identical window starts
earlier, either in a document with a smaller id or at a lower offset in the same document.

Comparing all pairs of shards would take quadratic time, so the data is partitioned by content.
A window's anchor (minimizer) is its substring with the smallest hash, so identical windows have the
same anchor. Consecutive windows with the same anchor form a segment. A segment whose anchor occurs
only once in the corpus contains no repeats and is not indexed. The rest are sharded by anchor.

Each shard builds a suffix array, in which identical windows are adjacent, and its LCP array.
Frequent anchors are salted across multiple shards. Each of those shards emits its distinct windows
in suffix order, and these sorted runs are bucketed by window hash and merged by binary search.
Hashes are only used for partitioning; every repeat is verified by comparing bytes.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, substring, transform

from bookvalue.llm import spans
from bookvalue.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    sizes_to_bounds,
    find_consecutive_runs,
    sliding_uint64_view,
    from_binary_column,
    sequence_ids_at,
    chunk_by_size,
    run_bounds,
    mix64,
    concat_ranges,
)
from bookvalue.llm.blocks import (
    DocumentBlock,
    BlockedCorpus,
    KeyCounts,
    count_keys,
    lookup_totals,
)
from bookvalue.llm.corpus import (
    deduplicate_texts,
    bind_once,
    deduplicate_by_id,
    text_bytes,
)
from bookvalue.llm.minima import find_minimizer_runs, sliding_argmin
from bookvalue.llm.suffix_arrays import build_lcp_array, build_suffix_array
from bookvalue.sources.scratch import materialize

_SEGMENTS_SCHEMA = "home long, is_split boolean, doc_id long, start int, content binary"
# Each row holds either a span, or a sorted run and the bucket it will be merged in.
_SHARD_RESULT_SCHEMA = (
    f"{spans.SPAN_SCHEMA}, bucket long, windows binary, doc_ids binary, starts binary"
)
_HASH_BATCH_SIZE = 1 << 15
_MAX_SEGMENT_WINDOWS = 1 << 12


@dataclass(frozen=True)
class RepeatSettings:
    """Deduplication settings. ``length`` must be at least 8.

    The other two fields limit memory use and never affect the result.
    """

    length: int = 100
    shard_bytes: int = 1 << 18
    anchor_segments_per_shard: int = 128

    @property
    def anchor_length(self) -> int:
        """Anchor size in bytes: about two fifths of the window length, as a multiple of 8."""
        return max(self.length // 20, 1) * 8


class _Segments(NamedTuple):
    """Per segment, the windows starting at ``first .. last`` in text ``owner`` share ``anchor``."""

    anchor: np.ndarray
    occurrences: np.ndarray
    owner: np.ndarray
    first: np.ndarray
    last: np.ndarray


class _SortedRun(NamedTuple):
    """Distinct windows in ascending order, each with its earliest known location."""

    windows: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray


def find_repeated_bytes(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return each document's ``n_bytes``, the maximal ``spans`` covered by repeats, and ``kept``.

    ``kept`` holds the remaining bytes, so it may contain partial multi-byte characters. Windows may
    overlap and are compared on the original input. Null text is treated as empty, and text shorter
    than one window is left unchanged. For null and duplicate ids, see
    :func:`~bookvalue.llm.corpus.deduplicate_by_id`.
    """
    if settings.length < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    texts, duplicates, n_texts, n_bytes = deduplicate_texts(docs)
    blocks = BlockedCorpus.of(texts, n_texts, n_bytes).counted(
        partial(_count_anchors, settings)
    )
    annotated, removals_col = spans.with_removals(
        docs, _find_repeated_spans(blocks, settings), duplicates
    )
    size = F.length(text_bytes())
    removed_spans = spans.resolve_removals(removals_col, size, settings.length)
    return annotated.withColumn("spans", removed_spans).select(
        "doc_id",
        size.cast("long").alias("n_bytes"),
        "spans",
        bind_once(
            text_bytes(), lambda content: _remove_byte_spans(content, col("spans"))
        ).alias("kept"),
    )


def _remove_byte_spans(content: Column, removed_spans: Column) -> Column:
    def slice_content(gap: Column) -> Column:
        return substring(content, gap["start"] + 1, gap["end"] - gap["start"]).cast(
            "string"
        )

    parts = transform(
        spans.complement_spans(removed_spans, F.length(content)), slice_content
    )
    return array_join(parts, "").cast("binary")


def _find_repeated_spans(blocks: BlockedCorpus, settings: RepeatSettings) -> DataFrame:
    n_buckets = blocks.count
    shard_results = materialize(
        blocks.apply(partial(_find_shared_segments, settings), _SEGMENTS_SCHEMA)
        .select("*", blocks.block_of("home"))
        .groupBy("block")
        .applyInArrow(
            lambda segments: _search_shards(settings, n_buckets, segments),
            _SHARD_RESULT_SCHEMA,
        )
    )
    cross_shard_spans = (
        shard_results.filter("bucket IS NOT NULL")
        .select("bucket", *_SortedRun._fields)
        .groupBy("bucket")
        .applyInArrow(
            lambda runs: _merge_bucket(settings.length, runs), spans.SPAN_SCHEMA
        )
    )
    return (
        shard_results.filter("bucket IS NULL")
        .select(cross_shard_spans.columns)
        .union(cross_shard_spans)
    )


def _build_segments(settings: RepeatSettings, texts: list[bytes]) -> _Segments:
    data = b"".join(texts)
    bounds = sizes_to_bounds([len(text) for text in texts])
    uint64_view = sliding_uint64_view(data)
    length = settings.length
    anchor_positions = np.empty(max(len(data) - length + 1, 0), np.uint32)
    for start in range(0, len(anchor_positions), _HASH_BATCH_SIZE):
        end = min(start + _HASH_BATCH_SIZE, len(anchor_positions))
        hashes = _substring_hashes(
            uint64_view[start : end + length - 8], settings.anchor_length
        )
        anchor_positions[start:end] = (
            sliding_argmin(hashes, length - settings.anchor_length + 1) + start
        )
    text_idx, first, last, anchor_starts = find_minimizer_runs(
        anchor_positions, bounds, length
    )
    anchor = _hash_at(uint64_view, anchor_starts, settings.anchor_length)
    first = first - bounds[text_idx]
    last = last - bounds[text_idx]
    # In periodic text the anchor's position advances but its value stays the same. Merge these
    # runs into one segment and count it twice.
    runs = run_bounds(text_idx, anchor, first // _MAX_SEGMENT_WINDOWS)
    first_idx = runs[:-1]
    last_idx = runs[1:] - 1
    occurrences = np.minimum(np.diff(runs), 2)
    return _Segments(
        anchor[first_idx],
        occurrences,
        text_idx[first_idx],
        first[first_idx],
        last[last_idx],
    )


def _substring_hashes(uint64_view: np.ndarray, length: int) -> np.ndarray:
    """Compute a fast hash of every ``length``-byte substring by combining hashes of shorter ones."""
    hashes = uint64_view * GOLDEN_GAMMA
    hashed_length = 8
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = ((hashes ^ hashes >> 29)[:-step] + hashes[step:]) * GOLDEN_GAMMA
        hashed_length += step
    return hashes


def _hash_at(uint64_view: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a well-mixed hash of the ``length`` bytes at each offset in ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes ^ uint64_view[starts + min(offset, length - 8)])
    return hashes


def _count_anchors(settings: RepeatSettings, block: DocumentBlock) -> KeyCounts:
    segments = _build_segments(settings, block.texts)
    return count_keys(np.repeat(segments.anchor, segments.occurrences))


def _find_shared_segments(
    settings: RepeatSettings, block: DocumentBlock, totals: np.ndarray
) -> pa.Table:
    """Return the segments whose anchor occurs more than once.

    ``home`` is the salted shard key: segments with the same value must go to the same shard.
    """
    segments = _build_segments(settings, block.texts)
    (occurrences,) = lookup_totals(segments.anchor, totals)
    anchor, _, text_idx, first, last = (field[occurrences > 1] for field in segments)
    n_salts = -(-occurrences[occurrences > 1] // settings.anchor_segments_per_shard)
    location_hash = mix64(
        mix64(block.ids[text_idx].view(np.uint64)) + first.view(np.uint64)
    )
    byte_ranges = zip(
        text_idx.tolist(), first.tolist(), (last + settings.length).tolist()
    )
    contents = [block.texts[i][start:end] for i, start, end in byte_ranges]
    return pa.table(
        {
            "home": (anchor + location_hash % n_salts.view(np.uint64)).view(np.int64),
            "is_split": n_salts > 1,
            "doc_id": block.ids[text_idx],
            "start": first.astype(np.int32),
            "content": pa.array(contents, pa.binary()),
        }
    )


def _iter_shards(segments: pa.Table, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield shards of about ``shard_bytes``, sorted in corpus order, never splitting a ``home`` key."""
    segments = segments.sort_by("home")
    key_bounds = run_bounds(segments["home"].to_numpy())
    sizes = np.diff(from_binary_column(segments["content"], np.uint8)[1][key_bounds])
    for chunk in chunk_by_size(sizes, shard_bytes):
        shard = segments[key_bounds[chunk.start] : key_bounds[chunk.stop]]
        yield shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _search_shards(
    settings: RepeatSettings, n_buckets: int, segments: pa.Table
) -> pa.Table:
    shards = _iter_shards(segments, settings.shard_bytes)
    repeats, runs = zip(*(_search_shard(settings.length, shard) for shard in shards))
    merged_run, cross_shard_repeats = _merge_runs(runs, settings.length)
    parts = [
        *repeats,
        cross_shard_repeats,
        _partition_into_buckets(merged_run, settings.length, n_buckets),
    ]
    return pa.concat_tables(parts, promote_options="default").combine_chunks()


def _search_shard(length: int, shard: pa.Table) -> tuple[pa.Table, _SortedRun]:
    """Return the repeats within a shard, and its distinct windows that may also occur in other shards."""
    symbols, bounds = from_binary_column(shard["content"], np.uint8)
    suffix_array = build_suffix_array(symbols, length)
    group_ids = np.cumsum(
        build_lcp_array(symbols.tobytes(), suffix_array, length) < length
    )
    is_window = np.zeros(len(symbols), bool)
    is_window[concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True
    window_ranks = np.flatnonzero(is_window[suffix_array])
    earliest = np.minimum.reduceat(
        suffix_array[window_ranks], run_bounds(group_ids[window_ranks])[:-1]
    )
    is_window[earliest] = False

    def to_doc_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_idx = sequence_ids_at(bounds, positions)
        starts = (
            shard["start"].to_numpy()[segment_idx] + positions - bounds[segment_idx]
        )
        return shard["doc_id"].to_numpy()[segment_idx], starts.astype(np.int32)

    candidates = earliest[
        shard["is_split"].to_numpy()[sequence_ids_at(bounds, earliest)]
    ]
    windows = np.ndarray(len(symbols) - length + 1, f"S{length}", symbols, strides=(1,))
    repeats = _to_spans(*to_doc_offsets(np.flatnonzero(is_window)), length)
    return repeats, _SortedRun(windows[candidates], *to_doc_offsets(candidates))


def _partition_into_buckets(run: _SortedRun, length: int, n_buckets: int) -> pa.Table:
    offsets = np.arange(len(run.windows)) * length
    bucket = (
        _hash_at(sliding_uint64_view(run.windows.tobytes()), offsets, length)
        % n_buckets
    ).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    packed = {
        name: to_binary_column(field[order], bounds)
        for name, field in run._asdict().items()
    }
    return pa.table({"bucket": bucket[order[bounds[:-1]]], **packed})


def _merge_bucket(length: int, rows: pa.Table) -> pa.Table:
    windows, bounds = from_binary_column(rows["windows"], f"S{length}")
    doc_ids = from_binary_column(rows["doc_ids"], np.int64)[0]
    starts = from_binary_column(rows["starts"], np.int32)[0]
    parts = (np.split(field, bounds[1:-1]) for field in (windows, doc_ids, starts))
    return _merge_runs(tuple(map(_SortedRun, *parts)), length)[1]


def _merge_runs(
    runs: tuple[_SortedRun, ...], length: int
) -> tuple[_SortedRun, pa.Table]:
    """Merge sorted runs pairwise; return the merged run and the spans of the duplicate windows."""
    queue = deque([run for run in runs if len(run.windows)] or runs[:1])
    doc_ids = [np.empty(0, np.int64)]
    starts = [np.empty(0, np.int32)]
    while len(queue) > 1:
        run, duplicates = _merge_pair(queue.popleft(), queue.popleft())
        queue.append(run)
        doc_ids.append(duplicates.doc_ids)
        starts.append(duplicates.starts)
    return queue[0], _to_spans(np.concatenate(doc_ids), np.concatenate(starts), length)


def _merge_pair(left: _SortedRun, right: _SortedRun) -> tuple[_SortedRun, _SortedRun]:
    """Merge two runs by binary search; return the earliest occurrences and the later duplicates."""
    insert_idx = np.searchsorted(left.windows, right.windows)
    matches = np.flatnonzero(
        left.windows.take(insert_idx, mode="clip") == right.windows
    )
    merged = _SortedRun(
        *(np.insert(field, insert_idx, other) for field, other in zip(left, right))
    )
    right_idx = insert_idx[matches] + matches
    left_idx = insert_idx[matches] + matches + 1
    right_is_later = np.where(
        merged.doc_ids[right_idx] == merged.doc_ids[left_idx],
        merged.starts[right_idx] > merged.starts[left_idx],
        merged.doc_ids[right_idx] > merged.doc_ids[left_idx],
    )
    is_dup = np.zeros(len(merged.windows), bool)
    is_dup[np.where(right_is_later, right_idx, left_idx)] = True
    return _SortedRun(*(field[~is_dup] for field in merged)), _SortedRun(
        *(field[is_dup] for field in merged)
    )


def _to_spans(doc_ids: np.ndarray, starts: np.ndarray, length: int) -> pa.Table:
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    first, last = find_consecutive_runs(starts, doc_ids)
    ends = starts[last] + length
    return pa.table({"doc_id": doc_ids[first], "start": starts[first], "end": ends})
