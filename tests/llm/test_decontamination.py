"""Tests for benchmark decontamination against a brute-force n-gram scan."""

import hashlib
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from bookvalue.llm import queries
from bookvalue.llm.decontamination import (
    DecontaminationSettings,
    measure_contamination,
    drop_contaminated,
    find_longest_matches,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    edge_case_texts,
    covered_positions,
    make_partitioned_df,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    texts: dict, items: list[tuple]
) -> dict[int, tuple[int, set[int], list[str]]]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[pos : pos + 10]].add(
                "" if item_id is None else str(item_id)
            )
    results = {}
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if words[pos : pos + length] in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + length))
                    matched_item_ids |= item_ids_by_ngram[words[pos : pos + length]]
        results[doc_id] = len(words), matched_positions, sorted(matched_item_ids)
    return results


@pytest.fixture(scope="module")
def leaky() -> tuple[dict, list[tuple]]:
    generator = TextGenerator()
    long_words = generator.words(40)
    short_text = "Two, small-Words"
    items = [
        (9, " ".join(long_words)),
        (10, " ".join(long_words[5:25])),
        (2, short_text),
        (2, short_text),
        (3, None),
    ]
    items += [
        (4, "..."),
        (None, generator.text(12)),
        (9, generator.text(11)),
        (5, "la " * 30),
    ]
    texts = [
        *edge_case_texts(generator),
        "two small",
        "words",
        f"{generator.text(5)} TWO small\nwords!",
    ]
    texts += [
        " ".join(generator.words(3) + long_words[n : 2 * n] + generator.words(2))
        for n in range(8, 20)
    ]
    texts += [
        items[6][1],
        items[7][1],
        items[7][1],
        " ".join(long_words[:12] + long_words[:30]),
    ]
    return dict(enumerate(texts)), items


@pytest.mark.parametrize(
    "settings",
    [
        DecontaminationSettings(),
        DecontaminationSettings(shard_bytes=300, part_bytes=300),
    ],
    ids=["standard", "tiny shards and several parts"],
)
def test_contamination_matches_brute_force_scan(spark, leaky, settings):
    texts, items = leaky
    rows = collect_by_id(
        measure_contamination(
            make_documents_df(spark, texts),
            make_partitioned_df(spark, items, ITEMS_SCHEMA),
            settings,
        )
    )
    actual = {
        doc_id: (row.n_words, covered_positions(row.spans), row.item_ids)
        for doc_id, row in rows.items()
    }
    assert actual == reference_contamination(texts, items)
    assert all(row.n_hit == len(actual[doc_id][1]) for doc_id, row in rows.items())
    assert (rows[max(rows)].longest_match, rows[max(rows)].longest_match_start) == (
        30,
        12,
    )
    assert (rows[0].longest_match, rows[0].longest_match_start) == (0, None)


def test_finds_first_occurrence_of_longest_match_per_item(spark, leaky):
    texts = {doc_id: text for doc_id, text in leaky[0].items() if doc_id != 7}
    items = leaky[1]
    matches = defaultdict(list)
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for doc_id, doc_words in (
            (doc_id, tokenize(text)) for doc_id, text in texts.items()
        ):
            matches["" if item_id is None else str(item_id)] += [
                (
                    -len(
                        os.path.commonprefix(
                            [doc_words[doc_pos:], item_words[item_pos:]]
                        )
                    ),
                    doc_id,
                    doc_pos,
                    item_pos,
                )
                for doc_pos in range(len(doc_words))
                for item_pos in range(len(item_words))
                if doc_words[doc_pos] == item_words[item_pos]
            ]
    actual = find_longest_matches(
        make_documents_df(spark, texts), make_partitioned_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    expected = {
        item_id: min(item_matches)
        for item_id, item_matches in matches.items()
        if item_matches
    }
    assert {row.item_id: (-row.n_words, *row[2:]) for row in actual} == expected


def test_sample_documents_match_reference(spark, small_tables, sample_texts):
    items = pq.read_table(f"{small_tables}/benchmark.parquet").to_pylist()
    reference = reference_contamination(
        sample_texts, [(item["item_id"], item["text"]) for item in items]
    )
    expected = {
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, (n_words, positions, item_ids) in reference.items()
    }
    actual = queries.benchmark_contamination(spark, small_tables).collect()
    assert {row[:6] for row in actual} == expected


def test_drop_contaminated_keeps_clean_documents_and_all_columns(spark):
    rows = [
        (1, "a leaked item"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(
            make_partitioned_df(spark, [(1, "Leaked")], ITEMS_SCHEMA)
        ),
    )
    assert clean_df.columns == docs_df.columns and sorted(collect_by_id(clean_df)) == [
        2,
        3,
    ]


def test_handles_empty_inputs(spark):
    (row,) = measure_contamination(
        make_documents_df(spark, ["some text"]),
        make_partitioned_df(spark, [], ITEMS_SCHEMA),
    ).collect()
    assert (row.n_words, row.contaminated, row.item_ids) == (2, False, [])
    assert (
        measure_contamination(
            make_documents_df(spark, []),
            make_partitioned_df(spark, [(1, "a")], ITEMS_SCHEMA),
        ).collect()
        == []
    )
