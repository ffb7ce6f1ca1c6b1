"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of non-letters is collapsed to one space. Training counts the
n-grams of all labelled texts. The model is a buckets-by-languages matrix of log-probabilities,
whose size is checked before it is collected and broadcast. Scoring multiplies each batch's sparse
count matrix by the model matrix.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bookvalue.llm.arrays import (
    sizes_to_bounds,
    bounds_to_sequence_ids,
    chunk_by_size,
    run_bounds,
    concat_ranges,
)
from bookvalue.llm.corpus import text_bytes

UNDETERMINED = "und"
MAX_MODEL_CELLS = 1 << 25
_CHUNK_CHARS = 1 << 16
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    ``log_probabilities`` has one row per hash bucket and one column per language. The number of
    buckets is a power of two.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int


def fit_language_model(
    labelled_docs: DataFrame,
    max_order: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using n-grams of 1 to ``max_order`` characters.

    Rows with a null ``lang`` or no letters are ignored; duplicate rows are counted each time.
    Raises ``ValueError`` if languages times buckets would exceed ``MAX_MODEL_CELLS``.
    """
    n_buckets = 1 << bucket_bits
    most = MAX_MODEL_CELLS // n_buckets
    train_df = labelled_docs.select(
        col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in train_df.select("lang").distinct().take(most + 1)
    )
    if len(languages) > most:
        raise ValueError(
            f"more than {most} languages: lower bucket_bits or clean the labels"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the number of texts per language.
        counts = np.zeros((len(languages), n_buckets + 1), np.int64)
        label_ids = {language: i for i, language in enumerate(languages)}
        for batch, ngrams, bounds in _iter_ngram_chunks(
            batches, max_order, bucket_bits, sort_by="lang"
        ):
            labels = np.array([label_ids[name] for name in batch["lang"].to_pylist()])
            np.add.at(counts[:, -1], labels, _has_letter(bounds, max_order))
            runs = run_bounds(labels)
            for label, start, end in zip(
                labels[runs[:-1]], bounds[runs[:-1]], bounds[runs[1:]]
            ):
                counts[label, :-1] += np.bincount(
                    ngrams[:, start:end].ravel(), minlength=n_buckets
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    totals = (
        train_df.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), n_buckets + 1))
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    seen_labels = np.flatnonzero(counts[:, -1])
    text_counts = counts[seen_labels, -1]
    ngram_counts = counts[seen_labels, 1:-1] + smoothing
    log_probabilities = np.zeros((n_buckets, len(seen_labels)), np.float32)
    log_probabilities[1:] = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).T
    seen_languages = [languages[i] for i in seen_labels]
    return LanguageModel(
        seen_languages,
        np.log(text_counts / text_counts.sum()),
        log_probabilities,
        max_order,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` for every row.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the first language in code point order. ``doc_id`` is only passed
    through, so it may be null or duplicated. No shuffle is needed.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = len(model.log_probabilities).bit_length() - 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ngrams, bounds in _iter_ngram_chunks(
            batches, max_order, bucket_bits
        ):
            predictions = np.full(len(batch), -1)
            scores = np.zeros(len(batch))
            if len(log_priors):
                has_letter = _has_letter(bounds, max_order)
                log_joint = (
                    _log_likelihoods(ngrams, bounds, broadcast_log_probs.value)
                    + log_priors
                )[has_letter]
                predictions[has_letter] = log_joint.argmax(axis=1)
                scores[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels[predictions],
                    "score": scores,
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _log_likelihoods(
    ngrams: np.ndarray, bounds: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Multiply the sparse texts-by-buckets count matrix by the dense log-probability matrix."""
    n_buckets = len(log_probs)
    n_texts = len(bounds) - 1
    row_starts = (np.arange(n_texts) * n_buckets).astype(
        np.min_scalar_type(n_texts * n_buckets)
    )
    cells = np.sort((ngrams + row_starts[bounds_to_sequence_ids(bounds)]).ravel())
    runs = run_bounds(cells)
    cells = cells[runs[:-1]]
    counts = np.diff(runs).astype(np.float64)
    row_offsets = np.searchsorted(cells, row_starts)
    columns = (cells & (n_buckets - 1)).astype(np.intp)
    return np.column_stack(
        [
            np.add.reduceat(weights[columns] * counts, row_offsets)
            for weights in log_probs.T
        ]
    )


def _has_letter(bounds: np.ndarray, max_order: int) -> np.ndarray:
    return np.diff(bounds) > max_order


def _iter_ngram_chunks(
    batches: Iterator[pa.RecordBatch],
    max_order: int,
    bucket_bits: int,
    sort_by: str | None = None,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches, each with its n-gram buckets (order by position) and its text bounds.

    Each text is left-padded with ``max_order`` spaces so that no n-gram spans two texts. A space
    is encoded as 0, so all-space n-grams hash to bucket 0, which the model ignores.
    """
    all_codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letter_codes = all_codes * np.strings.isalpha(all_codes.view("U1"))
    padding = " " * max_order
    for batch in batches:
        batch = batch.sort_by(sort_by) if sort_by else batch
        sizes = pc.binary_length(batch["text"]).to_numpy() + max_order
        for chunk in chunk_by_size(sizes, _CHUNK_CHARS):
            raw_texts = batch["text"][chunk].to_pylist()
            texts = [
                padding + text.decode(errors="replace").lower() for text in raw_texts
            ]
            codes = letter_codes.take(
                np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
            )
            starts = sizes_to_bounds([len(text) for text in texts])[:-1]
            keep = codes != 0
            keep[1:] |= codes[:-1] != 0
            keep[concat_ranges(starts, np.full(len(starts), max_order))] = True
            bounds = sizes_to_bounds(np.add.reduceat(keep, starts, dtype=np.int64))
            yield batch[chunk], _hash_ngrams(
                codes[keep], max_order, bucket_bits
            ), bounds


def _hash_ngrams(codes: np.ndarray, max_order: int, bucket_bits: int) -> np.ndarray:
    padded = np.pad(codes, (0, max_order))
    ngrams = np.empty((max_order, len(codes)), np.uint32)
    state = np.zeros(len(codes), np.uint32)
    for offset in range(max_order):
        state = (state ^ (state >> 15)) + padded[offset : offset + len(codes)]
        state *= _HASH_MULTIPLIER
        ngrams[offset] = state >> (32 - bucket_bits)
    return ngrams
