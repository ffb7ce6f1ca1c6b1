"""Tests for the Spark utilities shared by several operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from bookvalue.llm.blocks import BlockedCorpus, count_keys, lookup_totals
from bookvalue.llm.components import connected_components
from bookvalue.llm.corpus import deduplicate_texts, deduplicate_by_id
from bookvalue.llm.words import WHITESPACE_FOLDING, hash_words
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    make_partitioned_df,
    with_conflicting_columns,
)


def test_deduplicates_by_id_and_drops_null_ids(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (1, None), (2, None), (None, "c")]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = deduplicated_df.select("doc_id", "text", "rank").collect()
    assert sorted(map(tuple, actual)) == [(1, "a", "rank"), (2, None, "rank")]


def test_duplicates_map_to_first_document_with_same_text(spark):
    result = deduplicate_texts(make_documents_df(spark, ["é", None, "é", "", "b", "é"]))
    assert sorted(map(tuple, result.copies.collect())) == [(2, 0), (3, 1), (5, 0)]
    assert sorted(row.doc_id for row in result.texts.collect()) == [0, 1, 4]
    assert (result.n_texts, result.n_bytes) == (3, 3)


@pytest.mark.parametrize("n_blocks", [11, 40_000])
def test_each_block_receives_global_word_counts(scattered, n_blocks):
    generator = TextGenerator()
    texts = [None, *(generator.text(40) + " common" * 30 for _ in range(40))]

    def count_words(block):
        return count_keys(hash_words(block.texts, WHITESPACE_FOLDING).values)

    def lookup_counts(block, totals):
        word_hashes, offsets = hash_words(block.texts, WHITESPACE_FOLDING)
        counts = np.split(lookup_totals(word_hashes, totals)[0], offsets[1:-1])
        return pa.table({"doc_id": block.ids, "counts": counts})

    blocks = BlockedCorpus(make_documents_df(scattered, texts), n_blocks).counted(
        count_words
    )
    counts_df = blocks.apply(lookup_counts, "doc_id long, counts array<long>")
    tokenized_docs = [(text or "").split() for text in texts]
    expected = Counter(word for words in tokenized_docs for word in words)
    assert dict(counts_df.collect()) == {
        doc_id: [expected[w] for w in words]
        for doc_id, words in enumerate(tokenized_docs)
    }


@pytest.mark.parametrize("n_blocks", [1, 11, 40_000])
def test_keys_differing_by_one_bit_are_counted_separately(scattered, n_blocks):
    keys = np.array([0, *(1 << bit for bit in range(64)), 2**64 - 1], np.uint64)
    weights = np.arange(1, len(keys) + 1)

    def lookup_counts(block, totals):
        counts = [lookup_totals(keys, totals)[0]] * len(block.ids)
        return pa.table({"doc_id": block.ids, "counts": counts})

    blocks = BlockedCorpus(make_documents_df(scattered, ["x"] * 5), n_blocks)
    counted_blocks = blocks.counted(
        lambda block: count_keys(keys, weights * len(block.ids))
    )
    counts_df = counted_blocks.apply(lookup_counts, "doc_id long, counts array<long>")
    assert dict(counts_df.collect()) == dict.fromkeys(range(5), (5 * weights).tolist())


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = list(range(100, 164))
    TextGenerator().random.shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((9, n) for n in range(1, 9)),
        (2, 9),
        (50, 50),
        (None, 60),
    ]
    actual = dict(
        connected_components(
            make_partitioned_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert actual == {n: 100 for n in range(101, 164)} | {n: 1 for n in range(2, 10)}
