"""Benchmark decontamination using suffix arrays over the training text.

Documents are split into shards within their partitions, without a shuffle, and a word-level suffix
array is built for each shard. Every suffix of every benchmark item is binary-searched in every
shard, which gives its longest exact match there and all occurrences of that match. The benchmark is
broadcast in parts of bounded size, with one pass over the documents per part.

Words are compared as strings rather than hashes, ignoring ASCII case and punctuation. Items whose
text is null or has no words match nothing. A null ``item_id`` is treated as the empty string, and
rows that share an id are treated as one item with several texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from bookvalue.llm import spans
from bookvalue.llm.arrays import (
    sizes_to_bounds,
    to_list_column,
    sequence_ids_at,
    bounds_to_sequence_ids,
    chunk_by_size,
    concat_ranges,
)
from bookvalue.llm.corpus import deduplicate_by_id, text_bytes, exclude_ids
from bookvalue.llm.suffix_arrays import Matches, iter_prefix_matches, build_suffix_array
from bookvalue.llm.words import PUNCTUATION_FOLDING, to_word_strings, split_words
from bookvalue.operators.joins import union_all
from bookvalue.operators.ordering import with_running_totals
from bookvalue.sources.scratch import materialize

_HITS_SCHEMA = "doc_id long, n_words long, matches array<struct<start int, end int>>, items array<string>"
_LONGEST_MATCH_SCHEMA = (
    "item_id string, n_words long, doc_id long, doc_start long, item_start long"
)


@dataclass(frozen=True)
class DecontaminationSettings:
    """Search settings. ``shard_bytes`` and ``part_bytes`` only limit memory, not the result."""

    window_words: int = 10
    shard_bytes: int = 2 << 20
    part_bytes: int = 4 << 20


class _BenchmarkItems(NamedTuple):
    """Dictionary-encoded items: ``ids[i]`` has the words ``symbols[bounds[i] : bounds[i + 1]]``."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray


class _Shard(NamedTuple):
    """Documents sorted by id, each followed by a separator, and their suffix array (``order``)."""

    ids: np.ndarray
    bounds: np.ndarray
    order: np.ndarray


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Measure each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    A match must have at least ``window_words`` words or cover an entire shorter item. In addition
    to ``doc_id`` and ``n_words``, the result has these columns:

    * ``spans``, ``n_hit``: the matched word ranges and the number of words they cover.
    * ``contaminated``: whether the document has any match.
    * ``item_ids``: the matched items, sorted as strings.
    * ``longest_match``, ``longest_match_start``: in words; 0 and null if there is no match.

    A null text has no words. For null and duplicate ids see :func:`~.corpus.deduplicate_by_id`.
    """
    hits = _search_benchmark(
        docs,
        benchmark,
        settings,
        partial(_report_hits, settings.window_words),
        _HITS_SCHEMA,
    )
    sort_keys = transform(
        "matches",
        lambda span: struct(
            (span["start"] - span["end"]).alias("minus_length"), span["start"]
        ),
    )
    longest = array_min(sort_keys).cast("struct<minus_length long, start long>")
    return (
        hits.groupBy("doc_id", "n_words")
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in ("matches", "items"))
        )
        .withColumn("spans", spans.merge_spans(col("matches")))
        .select(
            "doc_id",
            "n_words",
            spans.covered_length(col("spans")).alias("n_hit"),
            (size("spans") > 0).alias("contaminated"),
            "spans",
            sort_array(array_distinct("items")).alias("item_ids"),
            coalesce(-longest["minus_length"], lit(0)).alias("longest_match"),
            longest["start"].alias("longest_match_start"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the documents that have no benchmark match, keeping all their columns."""
    contamination = measure_contamination(docs, benchmark, settings)
    return exclude_ids(deduplicate_by_id(docs), contamination.filter("contaminated"))


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return the longest exact match for each item that shares any word with the documents.

    The match is ``n_words`` long and starts at the zero-based word offsets ``item_start`` in the
    item and ``doc_start`` in document ``doc_id``. Ties go to the earliest match in the corpus.
    """
    position_cols = ("doc_id", "doc_start", "item_start")
    best = F.min(struct(-col("n_words"), *position_cols, "n_words"))
    candidates = _search_benchmark(
        docs, benchmark, settings, _report_longest_matches, _LONGEST_MATCH_SCHEMA
    )
    return candidates.groupBy("item_id").agg(
        *(best[name].alias(name) for name in ("n_words", *position_cols))
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings,
    report_fn: Callable[[_Shard, _BenchmarkItems, Iterator[Matches]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def search_partition(
        part: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        items = _parse_items(part.value)
        suffix_ends = items.bounds[1:][bounds_to_sequence_ids(items.bounds)]
        for batch in batches:
            for chunk in chunk_by_size(
                pc.binary_length(batch["text"]).to_numpy(), settings.shard_bytes
            ):
                shard, symbols = _index_shard(batch[chunk].sort_by("doc_id"), items)
                steps = iter_prefix_matches(
                    symbols, shard.order, items.symbols, suffix_ends
                )
                yield report_fn(shard, items, steps)

    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = unique_docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    parts = _broadcast_benchmark_parts(benchmark, settings.part_bytes)
    return union_all(
        texts.mapInArrow(partial(search_partition, part), schema) for part in parts
    )


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark in one or more parts, each at most one item over ``part_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    sized_items = items.withColumn("size", length("item_id") + length("text"))
    parts = materialize(
        with_running_totals(sized_items, ["item_id", "text"], ["size"]).withColumn(
            "part", floor((col("size_through") - col("size")) / part_bytes)
        )
    )
    for part_id in parts.agg(collect_set("part")).first()[0] or [0]:
        rows = parts.filter(col("part") == part_id).select("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in rows]
        )


def _parse_items(part: list[tuple[str, bytes]]) -> _BenchmarkItems:
    words = split_words([text for _, text in part], PUNCTUATION_FOLDING)
    encoded = to_word_strings(words).dictionary_encode()
    ids = pa.array([item_id for item_id, _ in part], pa.string())
    return _BenchmarkItems(
        ids, encoded.dictionary, encoded.indices.to_numpy(), words.bounds
    )


def _index_shard(
    docs: pa.RecordBatch, items: _BenchmarkItems
) -> tuple[_Shard, np.ndarray]:
    """Build the suffix array for a batch of documents, and return the shard and its symbols.

    Each separator and each occurrence of an out-of-vocabulary word gets a unique symbol.
    """
    words = split_words(docs["text"].to_pylist(), PUNCTUATION_FOLDING)
    vocab_ids = (
        pc.index_in(to_word_strings(words), items.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = np.insert(vocab_ids, words.bounds[1:], -1)
    oov_positions = np.flatnonzero(symbols < 0)
    symbols[oov_positions] = len(items.vocabulary) + np.arange(len(oov_positions))
    suffix_array = build_suffix_array(symbols, np.diff(items.bounds).max(initial=0))
    bounds = words.bounds + np.arange(len(words.bounds))
    return _Shard(docs["doc_id"].to_numpy(), bounds, suffix_array), symbols


def _find_occurrences(
    shard: _Shard, matches: Matches, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the shard positions of the matches in ``mask``, grouping matches with identical words.

    Returns each match's group id, the concatenated positions of all groups, and the group bounds.
    """
    low, first_indices, group_ids = np.unique(
        matches.low[mask], return_index=True, return_inverse=True
    )
    sizes = matches.high[mask][first_indices] - low
    return group_ids, shard.order[concat_ranges(low, sizes)], sizes_to_bounds(sizes)


def _report_hits(
    window: int, shard: _Shard, items: _BenchmarkItems, steps: Iterator[Matches]
) -> pa.RecordBatch:
    item_indices = bounds_to_sequence_ids(items.bounds)
    n_docs = len(shard.ids)
    n_items = max(len(items.ids), 1)
    min_lengths = np.minimum(np.diff(items.bounds), window)[item_indices]
    match_lengths = np.zeros(len(shard.order), np.int64)
    doc_item_keys = [np.empty(0, np.int64)]
    for matches in steps:
        excess_length = matches.length - min_lengths[matches.patterns]
        match_lengths[_find_occurrences(shard, matches, excess_length >= 0)[1]] = (
            matches.length
        )
        group_ids, positions, bounds = _find_occurrences(
            shard, matches, excess_length == 0
        )
        group_doc_keys = np.unique(
            bounds_to_sequence_ids(bounds) * n_docs
            + sequence_ids_at(shard.bounds, positions)
        )
        group_item_keys = np.unique(
            group_ids * n_items + item_indices[matches.patterns[excess_length == 0]]
        )
        low, high = (
            np.searchsorted(group_doc_keys, (group_item_keys // n_items + n) * n_docs)
            for n in (0, 1)
        )
        doc_indices = group_doc_keys[concat_ranges(low, high - low)] % n_docs
        doc_item_keys.append(
            np.unique(
                doc_indices * n_items + np.repeat(group_item_keys % n_items, high - low)
            )
        )

    doc_indices, matched_items = np.divmod(
        np.unique(np.concatenate(doc_item_keys)), n_items
    )
    positions = np.flatnonzero(match_lengths)
    starts = positions - shard.bounds[sequence_ids_at(shard.bounds, positions)]
    endpoints = [
        starts.astype(np.int32),
        (starts + match_lengths[positions]).astype(np.int32),
    ]
    match_spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": shard.ids,
            "n_words": np.diff(shard.bounds) - 1,
            "matches": to_list_column(
                match_spans, np.searchsorted(positions, shard.bounds)
            ),
            "items": to_list_column(
                items.ids.take(matched_items),
                np.searchsorted(doc_indices, range(n_docs + 1)),
            ),
        }
    )


def _report_longest_matches(
    shard: _Shard, items: _BenchmarkItems, steps: Iterator[Matches]
) -> pa.RecordBatch:
    """Return the first occurrence of each of an item's longest matches in the shard."""
    item_indices = bounds_to_sequence_ids(items.bounds)
    lengths, low, high = np.zeros((3, len(item_indices)), np.int64)
    max_lengths = np.ones(len(items.ids), np.int64)
    for matches in steps:
        lengths[matches.patterns] = max_lengths[item_indices[matches.patterns]] = (
            matches.length
        )
        low[matches.patterns], high[matches.patterns] = matches.low, matches.high
    suffixes = np.flatnonzero(lengths == max_lengths[item_indices])
    positions = np.array(
        [shard.order[low[i] : high[i]].min() for i in suffixes], np.int64
    )
    doc_indices = sequence_ids_at(shard.bounds, positions)
    return pa.record_batch(
        {
            "item_id": items.ids.take(item_indices[suffixes]),
            "n_words": lengths[suffixes],
            "doc_id": shard.ids[doc_indices],
            "doc_start": positions - shard.bounds[doc_indices],
            "item_start": suffixes - items.bounds[item_indices[suffixes]],
        }
    )
