"""Quality filtering based on repetition counts and a likelihood ratio against trusted text.

Two multinomials over hashed token unigrams and bigrams are estimated, one from the trusted
documents and one from the whole corpus. A document's score is its mean log-likelihood ratio per
n-gram: near or above zero for text that resembles the trusted documents, and well below zero for
text whose n-grams are rare in them. Only built-in column expressions are used.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bookvalue.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    with_target_flag,
    text_or_empty,
)

# Tokenize punctuation separately and preserve case, since both help distinguish junk from prose.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Store log ratios as integer millionths so that sums are exact and rounding cannot change a result.
_LOG_RATIO_SCALE = 1_000_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    ``min_log_ratio`` is negative because both multinomials agree on a clean corpus, so the scores
    of good documents are distributed around zero.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.2


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 16_384,
    smoothing: float = 4.0,
) -> list[int]:
    """Estimate ``log(P_trusted / P_corpus)`` per hash bucket, in millionths, in a single pass.

    Both multinomials are smoothed with the same weight of the uniform distribution: ``smoothing``
    pseudocounts per bucket, relative to the size of the trusted text. Sparse buckets therefore
    shrink towards zero, and all log ratios are zero if there is no trusted text. At most
    ``num_buckets`` rows are collected to the driver.
    """
    tokens = with_target_flag(docs, trusted_ids).select(
        "is_target", _tokenize().alias("token")
    )
    next_tokens = F.slice("token", 2, size("token")).alias("following")
    counts = (
        tokens.select("is_target", inline(arrays_zip("token", next_tokens)))
        .select(
            "is_target",
            explode(array(*_hash_buckets(col("token"), col("following"), num_buckets))),
        )
        .groupBy("col")
        .agg(count_if("is_target"), F.count("*"))
        .collect()
    )
    trusted_fraction = sum(row[1] for row in counts) / max(
        sum(row[2] for row in counts), 1
    )
    log_ratios = [0] * num_buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (
            corpus_count * trusted_fraction + smoothing
        )
        log_ratios[bucket] = round(_LOG_RATIO_SCALE * math.log(ratio))
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for every row, without a shuffle.

    * ``n_words``, ``word_chars``: count and total length of words, delimited by ASCII whitespace.
    * ``n_symbols``: number of characters in ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a window that occurs more than once in the text.
    * ``base_failed``: the text has too few words or too many repeated words.
    * ``kept``: ``base_failed`` is false and ``log_ratio`` is at least ``min_log_ratio``.

    Null text is treated as empty: all metrics are 0 and the row is not kept. ``doc_id`` is only
    passed through, so rows with null or duplicate IDs are evaluated like any other.
    """
    return docs.select("doc_id", inline(array(_quality_verdict(log_ratios, rules))))


def filter_by_quality(
    docs: DataFrame, log_ratios: list[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    return docs.filter(_quality_verdict(log_ratios, rules)["kept"])


def _quality_verdict(log_ratios: list[int], rules: QualityRules) -> Column:
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, rules.window_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            bind_once(
                _tokenize(), lambda tokens: _mean_log_ratio(tokens, log_ratios)
            ).alias("log_ratio"),
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < rules.min_words) | is_repetitive
        return (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField(
                "kept", ~base_failed & (metrics["log_ratio"] >= rules.min_log_ratio)
            )
            .withField("log_ratio", metrics["log_ratio"])
        )

    return bind_once(
        bind_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_metrics),
        apply_rules,
    )


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)


def _hash_buckets(token: Column, next_token: Column, num_buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. The last token is paired with an empty string."""
    hashes = [xxhash64(token), xxhash64(token, coalesce(next_token, lit("")))]
    return [pmod(value, lit(num_buckets)).cast("int") for value in hashes]


def _mean_log_ratio(tokens: Column, log_ratios: list[int]) -> Column:
    # Use one string that is constant-folded into an array; a literal per bucket is slow to plan.
    lookup_table = split(lit(",".join(map(str, log_ratios))), ",").cast("array<long>")

    def score_token(token: Column, pos: Column) -> Column:
        unigram, bigram = _hash_buckets(token, get(tokens, pos + 1), len(log_ratios))
        return lookup_table[unigram] + lookup_table[bigram]

    n_ngrams = 2.0 * greatest(size(tokens), lit(1))
    return _array_sum(transform(tokens, score_token)) / (n_ngrams * _LOG_RATIO_SCALE)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any ``width``-word window that occurs more than once.

    A hash check rules out duplicate windows for most texts. Only the remaining texts need their
    windows sorted, which makes duplicates adjacent.
    """
    start_words = F.slice(words, 1, greatest(size(words) - width + 1, lit(0)))

    def window_at(pos: Column) -> list[Column]:
        # A slice would copy all the words for every window.
        return [words[pos + offset] for offset in range(width)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, pos: Column) -> Column:
            prev_words = get(sorted_windows, pos - 1)["words"]
            next_words = get(sorted_windows, pos + 1)["words"]
            return (entry["words"] == prev_words) | (entry["words"] == next_words)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(width))
            )
        )

    hashes = transform(start_words, lambda _, pos: xxhash64(*window_at(pos)))
    windows = transform(
        start_words,
        lambda _, pos: struct(
            concat_ws(" ", *window_at(pos)).alias("words"), pos.alias("start")
        ),
    )
    exact_count = bind_once(
        bind_once(sort_array(windows), find_duplicate_starts), count_covered_words
    )
    return when(bind_once(hashes, _count_duplicates) > 0, exact_count).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
