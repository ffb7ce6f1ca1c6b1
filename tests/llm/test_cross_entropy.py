"""Tests for cross-entropy scoring against pure-Python reference n-gram models."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import collect_list

from bookvalue.llm import queries
from bookvalue.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    edge_case_texts,
    make_partitioned_df,
    with_conflicting_columns,
)


def reference_entropies(
    texts: dict, target_ids: set[int], order: int
) -> dict[int, list[float]]:
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    word_counts = Counter(
        word for doc_id in target_ids for word in words_by_doc[doc_id]
    )
    vocab_size = sum(count >= 2 for count in word_counts.values()) + 2
    ngrams, counts = {}, {}
    for doc_id, words in words_by_doc.items():
        tokens = (
            ["<s>"] * order
            + [word if word_counts[word] >= 2 else "<unk>" for word in words]
            + ["</s>"]
        )
        ends = range(order + 1, len(tokens) + 1)
        ngrams[doc_id] = [
            [tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]
        counts[doc_id] = Counter(
            key
            for token_ngrams in ngrams[doc_id]
            for ngram in token_ngrams
            for key in (ngram, (*ngram[:-1], "*"))
        )
    target_model = sum((counts[doc_id] for doc_id in target_ids), Counter())
    background_model = sum(counts.values(), Counter())

    def compute_entropy(
        doc_id: int, model: Counter, held_out_counts: Counter, scale: float
    ) -> float:
        bits = 0.0
        for token_ngrams in ngrams[doc_id]:
            probability = 1 / vocab_size
            for ngram in token_ngrams:
                prior = vocab_size if len(ngram) == 1 else 100
                context = (*ngram[:-1], "*")
                probability = (
                    scale * (model[ngram] - held_out_counts[ngram])
                    + prior * probability
                )
                probability /= (
                    scale * (model[context] - held_out_counts[context]) + prior
                )
            bits -= math.log2(probability)
        return bits / len(ngrams[doc_id])

    return {
        doc_id: [
            compute_entropy(
                doc_id,
                target_model,
                counts[doc_id] if doc_id in target_ids else Counter(),
                1,
            ),
            compute_entropy(
                doc_id,
                background_model,
                counts[doc_id],
                target_model["*",] / background_model["*",],
            ),
        ]
        for doc_id in texts
    }


@pytest.mark.parametrize("order", [1, 2, 3])
def test_entropies_match_reference_models(scattered, order):
    in_domain = TextGenerator(1, "ka lo mi")
    out_of_domain = TextGenerator(2, "zu pe ri")
    texts = [
        *edge_case_texts(in_domain),
        *(
            generator.text(80)
            for _ in range(20)
            for generator in (in_domain, out_of_domain)
        ),
    ]
    texts = dict(enumerate([*texts, texts[9]]))
    target_ids = {0, 6, *range(9, 29, 2)}
    target_ids_df = make_partitioned_df(
        scattered, [(doc_id,) for doc_id in [*target_ids, 9, 999, None]], "doc_id long"
    )
    scores_df = cross_entropy_difference(
        make_documents_df(scattered, texts), target_ids_df, NgramSettings(order)
    )
    actual = collect_by_id(scores_df)
    for doc_id, expected in reference_entropies(texts, target_ids, order).items():
        row = actual[doc_id]
        assert [row.target_entropy, row.background_entropy] == pytest.approx(expected)
        assert row.score == pytest.approx(expected[0] - expected[1])
    in_domain_scores, out_of_domain_scores = (
        [actual[doc_id].score for doc_id in range(start, 49, 2)] for start in (29, 30)
    )
    assert max(in_domain_scores) < min(out_of_domain_scores)


def test_low_quality_documents_score_worse_than_held_out_good_documents(
    spark, medium_tables
):
    labels_df = queries.read(spark, medium_tables, "labels")
    scored_df = queries.cross_entropy_scores(spark, medium_tables).join(
        labels_df, "doc_id"
    )
    held_out_by_quality = scored_df.filter("quality = 0 OR toxic = 1").groupBy(
        "quality"
    )
    scores = dict(held_out_by_quality.agg(collect_list("score")).collect())
    correctly_ranked = [good < bad for good in scores[1] for bad in scores[0]]
    assert sum(correctly_ranked) / len(correctly_ranked) > 0.8


def test_scores_are_zero_when_target_is_empty(spark):
    rows = [(1, "a b a"), (1, "a b a"), (2, None), (None, "c")]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )
    actual = collect_by_id(cross_entropy_difference(docs_df, docs_df.limit(0)))
    assert {doc_id: (row.n_words, row.score) for doc_id, row in actual.items()} == {
        1: (3, 0),
        2: (0, 0),
    }


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert cross_entropy_difference(docs_df, docs_df).collect() == []
