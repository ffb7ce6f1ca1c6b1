"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are trained: a target model on the target documents and a background model
on all documents. Both use the target vocabulary, with out-of-vocabulary words mapped to a single
unknown token, and both have the same order and smoothing. Background counts are scaled to the size
of the target, so that neither model benefits from more training data. No n-grams are pruned, and
the models are never collected: each block of documents receives only the counts it needs.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from bookvalue.llm.arrays import bounds_to_sequence_ids, generate_salts, mix64
from bookvalue.llm.blocks import (
    DocumentBlock,
    BlockedCorpus,
    KeyCounts,
    count_keys,
    lookup_totals,
)
from bookvalue.llm.corpus import with_target_flag, deduplicate_by_id
from bookvalue.llm.words import WHITESPACE_FOLDING, hash_words

# Three special tokens, plus reserved keys for the total token count and the vocabulary size.
_START, _END, _UNKNOWN, _ALL_TOKENS, _ALL_WORDS = generate_salts(0, 5)
# Fixed-point scale for summing each block's fractional share of the vocabulary size as an integer.
_WORD_HASH_BUCKETS = 1 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_words long, target_entropy double, background_entropy double"
)


@dataclass(frozen=True)
class NgramSettings:
    """N-gram model settings. Vocabulary words occur at least ``min_count`` times in the target.

    Unigrams use add-one smoothing. Each higher order is interpolated with the next lower order,
    which is weighted as ``prior_strength`` occurrences of the context.
    """

    order: int = 2
    min_count: int = 2
    prior_strength: float = 100.0


class _Ngrams(NamedTuple):
    """Hashes of the n-grams ending at each token, by order, including start and end tokens."""

    hashes: list[np.ndarray]
    bounds: np.ndarray
    vocabulary_share: float


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return ``n_words``, each model's loss in bits per token, and ``score`` for every document.

    The score is ``target_entropy - background_entropy``; lower means more similar to the target.
    Scoring is leave-one-out: a document's own n-grams are excluded from the counts. Words are split
    on ASCII whitespace and ASCII case is ignored. Every text has an end token, which is the only
    scored token of a null or empty text. With no target documents, every score is 0. For null and
    duplicate ids, see :func:`~bookvalue.llm.corpus.deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    n_docs, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    scores = (
        BlockedCorpus.of(with_target_flag(docs, target_ids), n_docs, n_bytes or 0)
        .counted(_count_target_words)
        .counted(partial(_count_ngrams, settings))
        .apply(partial(_score_block, settings), _SCORES_SCHEMA)
    )
    return scores.withColumn("score", col("target_entropy") - col("background_entropy"))


def _count_target_words(block: DocumentBlock) -> KeyCounts:
    words, bounds = hash_words(block.texts, WHITESPACE_FOLDING)
    return count_keys(
        words, np.repeat(block.rows["is_target"].to_numpy(), np.diff(bounds))
    )


def _build_ngrams(
    settings: NgramSettings, block: DocumentBlock, word_totals: np.ndarray
) -> _Ngrams:
    words, bounds = hash_words(block.texts, WHITESPACE_FOLDING)
    (target_counts,) = lookup_totals(words, word_totals)
    in_vocab = target_counts >= max(settings.min_count, 1)
    doc_index = bounds_to_sequence_ids(bounds)
    vocab_share = (
        1 / target_counts[in_vocab & block.rows["is_target"].to_numpy()[doc_index]]
    ).sum()

    bounds = bounds + 2 * np.arange(len(bounds))
    tokens = np.full(bounds[-1], _END)
    tokens[np.arange(len(words)) + 2 * doc_index + 1] = np.where(
        in_vocab, words, _UNKNOWN
    )
    tokens[bounds[:-1]] = _START
    hashes = [tokens]
    for _ in range(1, settings.order):
        history = np.roll(hashes[-1], 1)
        history[bounds[:-1]] = hashes[-1][0]
        hashes.append(mix64(mix64(history) + tokens))
    return _Ngrams(hashes, bounds, vocab_share)


def _ngram_keys(ngrams: _Ngrams) -> np.ndarray:
    return np.concatenate([*ngrams.hashes, [_ALL_TOKENS, _ALL_WORDS]])


def _count_ngrams(
    settings: NgramSettings, block: DocumentBlock, word_totals: np.ndarray
) -> KeyCounts:
    """Count each n-gram in the block's target documents and in all of its documents."""
    ngrams = _build_ngrams(settings, block, word_totals)
    is_target = block.rows["is_target"].to_numpy()
    sizes = np.diff(ngrams.bounds)
    in_target = np.tile(np.repeat(is_target, sizes), settings.order)
    scaled_vocab_share = round(ngrams.vocabulary_share * _WORD_HASH_BUCKETS)
    return count_keys(
        _ngram_keys(ngrams),
        np.append(in_target, [(sizes - 1)[is_target].sum(), scaled_vocab_share]),
        np.append(np.ones_like(in_target), [(sizes - 1).sum(), scaled_vocab_share]),
    )


def _score_block(
    settings: NgramSettings,
    block: DocumentBlock,
    word_totals: np.ndarray,
    gram_totals: np.ndarray,
) -> pa.Table:
    ngrams = _build_ngrams(settings, block, word_totals)
    doc_index = bounds_to_sequence_ids(ngrams.bounds)
    n_tokens = np.diff(ngrams.bounds) - 1
    target, background = lookup_totals(_ngram_keys(ngrams), gram_totals, columns=2)
    in_doc_counts = [_in_document_counts(hashes, doc_index) for hashes in ngrams.hashes]
    # Add 2 for the unknown and end tokens, which can also be predicted.
    vocab_size = round(target[-1] / _WORD_HASH_BUCKETS) + 2

    def compute_entropy(
        totals: np.ndarray, in_model: np.ndarray | bool, scale: float
    ) -> np.ndarray:
        context_count = scale * (totals[-2] - in_model * n_tokens[doc_index])
        probability = 1 / vocab_size
        prior_weight = vocab_size
        for total, in_doc_count in zip(
            totals[:-2].reshape(settings.order, -1), in_doc_counts
        ):
            ngram_count = scale * (total - in_model * in_doc_count)
            probability = (ngram_count + prior_weight * probability) / (
                context_count + prior_weight
            )
            context_count = np.roll(ngram_count, 1)
            prior_weight = settings.prior_strength
        probability[ngrams.bounds[:-1]] = 1
        return -np.add.reduceat(np.log2(probability), ngrams.bounds[:-1]) / n_tokens

    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": n_tokens - 1,
            "target_entropy": compute_entropy(
                target, block.rows["is_target"].to_numpy()[doc_index], 1.0
            ),
            "background_entropy": compute_entropy(
                background, True, target[-2] / background[-2]
            ),
        }
    )


def _in_document_counts(hashes: np.ndarray, doc_index: np.ndarray) -> np.ndarray:
    """Return the frequency of each n-gram within its own document."""
    doc_ngram_keys = mix64(hashes) + doc_index.view(np.uint64)
    _, group_ids, counts = np.unique(
        doc_ngram_keys, return_inverse=True, return_counts=True
    )
    return counts.astype(np.int32)[group_ids]
