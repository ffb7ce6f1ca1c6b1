"""Removal of near-duplicate passages by compact windows (Peng, Wang and Deng, 2023).

A passage is any run of ``passage_words`` words, and its tokens are its word shingles. It repeats an
earlier passage if the Jaccard similarity of their tokens reaches the threshold.

1. Under each of several hash functions, a text's Cartesian tree groups all its passages into a few
   compact windows, each of passages with the same min-hash.
2. A window is joined to the earliest window of the corpus with that min-hash, which names a source
   and an alignment. A passage shared by any number of texts thus makes one row per text.
3. The intervals of joined windows are intersected across the hash functions. A passage that lies in
   ``min_votes`` of them is verified against each source that they name.
4. Unlike texts can stand in front of the true source. So a passage that has the votes but is like
   none of these sources is searched among all earlier ones: :mod:`~bookvalue.llm.passage_search`.

A copy that shares ``min_votes`` min-hashes with its source is thus always found, whatever other
texts hold them: near copies do so with high probability, and exact copies always. Where a passage's
min-hashes are all common, its whole content serves as one more signature, which spares exact copies
the last step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)

from bookvalue.llm import spans
from bookvalue.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    sizes_to_bounds,
    find_consecutive_runs,
    interval_coverage,
    from_binary_column,
    to_list_column,
    is_run_start,
    sequence_ids_at,
    bounds_to_sequence_ids,
    chunk_by_size,
    generate_salts,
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
    WORD_PATTERN,
    deduplicate_texts,
    bind_once,
    checkpoint_and_free_shuffles,
    deduplicate_by_id,
    word_count,
)
from bookvalue.llm.minima import find_compact_windows
from bookvalue.llm.passage_search import (
    SearchSettings,
    find_repeated_spans,
    build_search_keys,
)
from bookvalue.llm.words import WHITESPACE_FOLDING, Sequences, hash_shingles, hash_words
from bookvalue.sources.scratch import materialize

_INDEX_SCHEMA = (
    "doc_id long, tokens binary, keys binary, "
    "windows array<struct<signature long, first int, last int, centre int, votes int>>"
)
_CANDIDATES_SCHEMA = "doc_id long, first int, last int, source_id long, shift int"
_VERIFIED_SCHEMA = f"{spans.SPAN_SCHEMA}, first int, last int"
# With fewer holders than this, a signature can only join a passage to its exact copy.
_COMMON_SIGNATURE_COUNT = 3
_CHUNK_TOKENS = 1 << 16
_PASSAGE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PassageSettings:
    """With the defaults, a passage at the threshold gets enough votes 99 times in 100.

    ``tile_runs`` is the size of a tile's side. It limits memory and never changes the result.
    """

    passage_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 8
    min_votes: int = 4
    seed: int = 42
    tile_runs: int = 512

    @property
    def width(self) -> int:
        """The tokens in a passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def search(self) -> SearchSettings:
        return SearchSettings(
            self.passage_words, self.width, self.threshold, self.tile_runs
        )


class _SignatureWindows(NamedTuple):
    """The passages that start at ``first .. last`` have this signature, owed to ``centre``."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    is_tied: np.ndarray


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """For every document: ``n_words``, ``n_removed``, the removed ``spans`` and the ``text`` left.

    Words are runs of anything but ASCII white space, compared without ASCII case; spans count
    words. Earlier means a smaller id, or the same text without overlap, and passages are judged on
    the input. A repeat is removed from the first to the last shingle that it shares with its
    source, each word with the white space after it. A text without a repeat comes back unchanged,
    as does any that is null or shorter than a passage. For null and repeated ids see
    :func:`~bookvalue.llm.corpus.one_per_id`.
    """
    marked, removals = _with_removals(docs.select("doc_id", "text"), settings)
    size = col("n_words").cast("int")
    removed = spans.resolve_removals(removals, size, settings.passage_words)
    return (
        marked.withColumn("n_words", word_count())
        .withColumn("spans", removed)
        .select(
            "doc_id",
            "n_words",
            spans.covered_length(col("spans")).alias("n_removed"),
            "spans",
            _remove_word_spans(col("spans")).alias("text"),
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    length_column: str | None = None,
) -> DataFrame:
    """The documents with all their columns and ``text`` cut; those that lose every word go.

    ``length_column`` names a column of the documents that gets the new length of each cut text.
    """
    marked, removals = _with_removals(docs, settings)
    size = when(col(removals).isNotNull(), word_count().cast("int"))
    is_cut = F.size(removals) > 0
    kept = (
        marked.withColumn(
            removals, spans.resolve_removals(removals, size, settings.passage_words)
        )
        .filter(~is_cut | (spans.covered_length(col(removals)) < word_count()))
        .withColumn("text", _remove_word_spans(col(removals)))
    )
    if length_column in docs.columns:
        length = when(is_cut, F.length("text")).otherwise(col(length_column))
        kept = kept.withColumn(length_column, length)
    return kept.drop(removals)


def _remove_word_spans(removed: Column) -> Column:
    def kept(words: Column) -> Column:
        parts = transform(
            spans.complement_spans(removed, F.size(words)),
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(flatten(parts), "")

    cut = bind_once(regexp_extract_all("text", lit(rf"{WORD_PATTERN}\s*"), 0), kept)
    return when(F.size(removed) > 0, cut).otherwise(col("text"))


def _with_removals(docs: DataFrame, settings: PassageSettings) -> tuple[DataFrame, str]:
    docs = deduplicate_by_id(docs)
    texts, copies, n_texts, n_bytes = deduplicate_texts(docs)
    blocks = BlockedCorpus.of(texts, n_texts, n_bytes).counted(
        partial(_count_signatures, settings)
    )
    blocks = blocks.counted(partial(_count_tokens, settings))
    indexed = checkpoint_and_free_shuffles(
        blocks.apply(partial(_build_index, settings), _INDEX_SCHEMA)
    )
    candidates = checkpoint_and_free_shuffles(
        _join_earliest_occurrence(
            indexed.select("doc_id", inline("windows")), settings.passage_words
        )
        .select("*", blocks.block_of("doc_id"))
        .groupBy("block")
        .applyInArrow(
            lambda joined: _generate_candidates(settings, joined), _CANDIDATES_SCHEMA
        )
    )
    apart = (col("source_id") != col("doc_id")) | (
        -col("shift") >= settings.passage_words
    )
    verified = checkpoint_and_free_shuffles(
        _with_tokens(candidates.filter(apart), indexed, settings.width).mapInArrow(
            partial(_verify_batches, settings), _VERIFIED_SCHEMA
        )
    )
    tried = _summarise_verification(candidates, verified, settings.passage_words)
    further = find_repeated_spans(
        tried, indexed.select("doc_id", "keys"), settings.search
    )
    return spans.with_removals(
        docs, verified.drop("first", "last").union(further), copies
    )


def _summarise_verification(
    candidates: DataFrame, verified: DataFrame, passage_words: int
) -> DataFrame:
    """By document, the starts of the passages ``wanted`` for their votes, and of those ``settled``.

    A passage is settled if it has a source, or if all its words are removed anyway.
    """

    def starts_inside(span: Column) -> Column:
        return span.withField(
            "end", greatest(span["start"], span["end"] - passage_words + 1)
        )

    runs = collect_list(
        struct(col("first").alias("start"), (col("last") + 1).alias("end"))
    )
    found = verified.groupBy("doc_id").agg(
        runs.alias("runs"), collect_list(struct("start", "end")).alias("spans")
    )
    removed = transform(spans.merge_spans(col("spans")), starts_inside)
    settled = found.select("doc_id", concat("runs", removed).alias("settled"))
    return (
        candidates.groupBy("doc_id")
        .agg(runs.alias("wanted"))
        .join(settled, "doc_id", "left")
    )


def _compute_windows(
    settings: PassageSettings, block: DocumentBlock
) -> tuple[Sequences, _SignatureWindows]:
    tokens = hash_shingles(
        hash_words(block.texts, WHITESPACE_FOLDING), settings.shingle_words
    )
    width, found = settings.width, []
    for piece in chunk_by_size(np.diff(tokens.bounds), _CHUNK_TOKENS):
        bounds = tokens.bounds[piece.start : piece.stop + 1]
        base = bounds[0]
        values = tokens.values[bounds[0] : bounds[-1]]
        for multiplier in generate_salts(settings.seed, settings.hashes) | 1:
            hashes = values * multiplier
            left, centre, last_centre, right = find_compact_windows(
                hashes, bounds - base, width
            )
            first = np.maximum(left, centre - width + 1)
            last = np.minimum(last_centre, right - width + 1)
            places = (first + base, last + base, centre + base)
            found.append((mix64(hashes[centre]), *places, last_centre > centre))
    return tokens, _SignatureWindows(*map(np.concatenate, zip(*found)))


def _count_signatures(settings: PassageSettings, block: DocumentBlock) -> KeyCounts:
    """A window with several centres fixes no alignment, and so makes its signature a common one."""
    windows = _compute_windows(settings, block)[1]
    return count_keys(
        np.repeat(
            windows.signature, np.where(windows.is_tied, _COMMON_SIGNATURE_COUNT, 1)
        )
    )


def _window_coverage(
    windows: _SignatureWindows, chosen: np.ndarray, size: int
) -> np.ndarray:
    return interval_coverage(windows.first[chosen], windows.last[chosen] + 1, size)


def _find_candidate_windows(
    settings: PassageSettings,
    windows: _SignatureWindows,
    holders: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Which windows can lead to a candidate, and which tokens the passages around those have."""
    promising = sizes_to_bounds(
        _window_coverage(windows, holders > 1, bounds[-1]) >= settings.min_votes
    )
    useful = (holders > 1) & (promising[windows.last + 1] > promising[windows.first])
    centre = windows.centre[useful]
    last = windows.last[useful]
    owner = sequence_ids_at(bounds, centre)
    starts = np.maximum(centre - settings.width + 1, bounds[owner])
    ends = np.minimum(np.maximum(centre, last) + settings.width, bounds[owner + 1])
    return useful, interval_coverage(starts, ends, bounds[-1]) > 0


def _count_tokens(
    settings: PassageSettings, block: DocumentBlock, totals: np.ndarray
) -> KeyCounts:
    (tokens, bounds), windows = _compute_windows(settings, block)
    (holders,) = lookup_totals(windows.signature, totals)
    return count_keys(
        tokens[_find_candidate_windows(settings, windows, holders, bounds)[1]]
    )


def _build_index(
    settings: PassageSettings,
    block: DocumentBlock,
    totals: np.ndarray,
    token_totals: np.ndarray,
) -> pa.Table:
    """The windows that can lead to a candidate, by document and with its tokens and search keys.

    Tokens that no passage around such a window has are blanked to 0, so that they compress away.
    """
    (tokens, bounds), windows = _compute_windows(settings, block)
    (holders,) = lookup_totals(windows.signature, totals)
    useful, in_reach = _find_candidate_windows(settings, windows, holders, bounds)
    counts = np.zeros(len(tokens), np.int64)
    (counts[in_reach],) = lookup_totals(tokens[in_reach], token_totals)
    keys = build_search_keys(settings.search, Sequences(tokens, bounds), counts)
    common = np.flatnonzero(
        _window_coverage(windows, holders >= _COMMON_SIGNATURE_COUNT, len(tokens))
        == settings.hashes
    )
    content, common = _content_signatures(settings, Sequences(tokens, bounds), common)

    places = {
        name: np.concatenate([getattr(windows, name)[useful], common])
        for name in ("first", "last", "centre")
    }
    owner = sequence_ids_at(bounds, places["first"])
    fields = {
        "signature": np.concatenate([windows.signature[useful], content]).view(
            np.int64
        ),
        **{name: (at - bounds[owner]).astype(np.int32) for name, at in places.items()},
        "votes": np.repeat(
            np.int32([1, settings.min_votes]), [useful.sum(), len(common)]
        ),
    }
    by_document = pa.StructArray.from_arrays(fields.values(), list(fields)).take(
        np.argsort(owner)
    )
    listed, n_windows = np.unique(owner, return_counts=True)
    n_tokens = np.diff(bounds)[listed]
    stored = concat_ranges(bounds[listed], n_tokens)
    short_tokens = ((tokens.astype(np.uint32) | 1) * in_reach)[stored]
    return pa.table(
        {
            "doc_id": block.ids[listed],
            "tokens": to_binary_column(short_tokens, sizes_to_bounds(n_tokens)),
            "keys": to_binary_column(keys[stored], sizes_to_bounds(n_tokens)),
            "windows": to_list_column(by_document, sizes_to_bounds(n_windows)),
        }
    )


def _content_signatures(
    settings: PassageSettings, tokens: Sequences, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of all tokens of the passages at ``starts``, and the starts that need one.

    Of consecutive passages that their own text has already had, enough are kept to cover the rest.
    """
    content = np.zeros(len(starts), np.uint64)
    for offset in range(settings.width):
        content = content * GOLDEN_GAMMA + tokens.values[starts + offset]
    in_text = content + sequence_ids_at(tokens.bounds, starts).view(np.uint64)
    _, earliest, number = np.unique(in_text, return_index=True, return_inverse=True)
    again = np.flatnonzero(starts - starts[earliest[number]] >= settings.passage_words)
    needed = np.ones(len(starts), bool)
    needed[again] = starts[again] % settings.width == 0
    needed[again[np.concatenate(find_consecutive_runs(starts[again]))]] = True
    return content[needed], starts[needed]


def _join_earliest_occurrence(windows: DataFrame, passage_words: int) -> DataFrame:
    """The windows with an earlier holder. One that is longer than a passage can be its own."""
    place = struct("doc_id", "centre")
    # Stored first, because a join can only be split at a hot signature if it has its own stage.
    earliest = materialize(
        windows.groupBy("signature").agg(F.min(place).alias("source"))
    )
    return (
        windows.join(earliest, "signature")
        .filter(
            (place != col("source")) | (col("last") - col("first") >= passage_words)
        )
        .selectExpr(
            "doc_id",
            "first",
            "last",
            "votes",
            "source.doc_id AS source_id",
            "source.centre - centre AS shift",
        )
    )


def _generate_candidates(settings: PassageSettings, joined: pa.Table) -> pa.Table:
    """For each source and alignment, the runs of passages that have enough votes."""
    names = ("doc_id", "source_id", "shift", "first", "last", "votes")
    joined = joined.sort_by([(name, "ascending") for name in names[:3]])
    doc_id, source_id, shift, first, last, votes = (
        joined[name].to_numpy() for name in names
    )
    documents = is_run_start(doc_id)
    bounds = sizes_to_bounds(np.maximum.reduceat(last, np.flatnonzero(documents)) + 1)
    base = bounds[np.cumsum(documents) - 1]
    size = bounds[-1]
    depth = interval_coverage(
        np.repeat(base + first, votes), np.repeat(base + last + 1, votes), size
    )

    alignments = is_run_start(doc_id, source_id, shift)
    leader = np.flatnonzero(alignments)[np.cumsum(alignments) - 1]
    named = np.sort(concat_ranges(leader * size + base + first, last - first + 1))
    row, at = np.divmod(named[is_run_start(named)], size)
    enough = depth[at] >= settings.min_votes
    row, at = row[enough], (at - base[row])[enough].astype(np.int32)
    opening, closing = find_consecutive_runs(at, row)
    return pa.table(
        {
            "doc_id": doc_id[row[opening]],
            "first": at[opening],
            "last": at[closing],
            "source_id": source_id[row[opening]],
            "shift": shift[row[opening]],
        }
    )


def _with_tokens(candidates: DataFrame, indexed: DataFrame, width: int) -> DataFrame:
    """The tokens of each run, and those of its source; ``lag`` is what that text's ends cut off."""

    def run_from(start: Column) -> Column:
        return substring(
            "tokens", 4 * start + 1, 4 * (col("last") - col("first") + width)
        )

    tokens = indexed.select("doc_id", "tokens")
    aligned = col("first") + col("shift")
    start = greatest(
        least(aligned, (F.length("tokens") / 4).cast("int") - width), lit(0)
    )
    return (
        candidates.join(tokens, "doc_id")
        .withColumn("own", run_from(col("first")))
        .drop("tokens")
        .join(tokens.toDF("source_id", "tokens"), "source_id")
        .withColumns({"other": run_from(start), "lag": aligned - start})
        .select("doc_id", "first", "own", "other", "lag")
    )


def _verify_batches(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(from_binary_column(batch["own"], np.uint32)[1])
        for piece in chunk_by_size(sizes, _CHUNK_TOKENS):
            yield _verify_candidates(settings, batch[piece])


def _verify_candidates(
    settings: PassageSettings, runs: pa.RecordBatch
) -> pa.RecordBatch:
    width = settings.width
    threshold = settings.threshold
    own, own_bounds = from_binary_column(runs["own"], np.uint32)
    other, other_bounds = from_binary_column(runs["other"], np.uint32)
    own, other = sliding_window_view(own, width), sliding_window_view(other, width)
    passages = np.diff(own_bounds) - width + 1
    run = bounds_to_sequence_ids(sizes_to_bounds(passages))
    offset = concat_ranges(0, passages)
    mine = own_bounds[run] + offset
    theirs = other_bounds[run] + offset + runs["lag"].to_numpy()[run]
    theirs = np.clip(theirs, other_bounds[run], other_bounds[run + 1] - width)

    similar = np.empty(len(run), bool)
    for start in range(0, len(run), _PASSAGE_BATCH_SIZE):
        some = slice(start, start + _PASSAGE_BATCH_SIZE)
        source = other[theirs[some]]
        similar[some] = source.all(axis=1) & (
            _jaccard(own[mine[some]], source) >= threshold
        )
    similar = np.flatnonzero(similar)
    opening, closing = (
        similar[end] for end in find_consecutive_runs(similar, run[similar])
    )

    def shared_tokens(chosen: np.ndarray) -> np.ndarray:
        return (own[mine[chosen], :, None] == other[theirs[chosen], None, :]).any(
            axis=2
        )

    at = runs["first"].to_numpy()[run] + offset
    start = at[opening] + shared_tokens(opening).argmax(axis=1)
    end = (
        at[closing]
        + settings.passage_words
        - shared_tokens(closing)[:, ::-1].argmax(axis=1)
    )
    return pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(run[opening]),
            "start": np.int32(start),
            "end": np.int32(end),
            "first": np.int32(at[opening]),
            "last": np.int32(at[closing]),
        }
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of the sets in each pair of rows."""

    def distinct(rows: np.ndarray) -> np.ndarray:
        ordered = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(ordered[:, 1:] != ordered[:, :-1], axis=1)

    union = distinct(np.hstack([left, right]))
    return (distinct(left) + distinct(right) - union) / union
