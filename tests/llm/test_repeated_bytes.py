"""Test repeated byte string detection against a brute-force sliding-window reference."""

import hashlib
import random

import pytest

from bookvalue.llm import queries
from bookvalue.llm.repeated_bytes import RepeatSettings, find_repeated_bytes
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    edge_case_texts,
    covered_positions,
    make_partitioned_df,
    with_conflicting_columns,
)


def reference_repeated_bytes(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[set[int], bytes]]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data, removed = (texts[doc_id] or "").encode(), set()
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removed.update(range(offset, offset + length))
            seen.add(data[offset : offset + length])
        results[doc_id] = removed, bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
    return results


def assert_matches_reference(
    spark, texts: list[str | None], settings: RepeatSettings
) -> None:
    texts_by_id = {7 * index - 20: text for index, text in enumerate(texts)}
    rows = collect_by_id(
        find_repeated_bytes(make_documents_df(spark, texts_by_id), settings)
    )
    actual = {
        doc_id: (covered_positions(row.spans), bytes(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == reference_repeated_bytes(texts_by_id, settings.length)


@pytest.mark.parametrize(
    "settings",
    [RepeatSettings(), RepeatSettings(shard_bytes=500, anchor_segments_per_shard=1)],
    ids=["standard", "every anchor split over tiny shards"],
)
def test_finds_repeats_in_prose(scattered, settings):
    generator = TextGenerator()
    source = generator.text(200)
    texts = [
        *edge_case_texts(generator),
        source,
        source,
        "x",
        generator.edited(source, 6),
        "é" * 9_000,
    ]
    texts += [
        f"{generator.text(n % 4)}|{source[:n]}|{generator.text(n % 3)}"
        for n in range(80, 130)
    ]
    texts += ["\0" * 120, "a" + "\0" * 99, "b" + "\0" * 100, texts[7][500:4_000]]
    generator.random.shuffle(texts)
    assert_matches_reference(scattered, texts, settings)


@pytest.mark.parametrize("length", [8, 13])
def test_finds_repeats_in_random_two_letter_text(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("aä", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_reference(
        spark,
        texts,
        RepeatSettings(length, shard_bytes=300, anchor_segments_per_shard=8),
    )


def test_sample_documents_match_reference(spark, small_tables, sample_texts):
    expected = {
        (
            doc_id,
            len(removed) + len(retained),
            len(removed),
            sum(offset - 1 not in removed for offset in removed),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (removed, retained) in reference_repeated_bytes(
            sample_texts, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_byte_strings(spark, small_tables).collect()))
        == expected
    )


def test_duplicate_rows_are_not_counted_as_repeats(spark):
    text = TextGenerator().text(40)
    docs_df = make_partitioned_df(
        spark, [(1, text), (1, text), (None, text)], "doc_id long, text string"
    )
    (row,) = find_repeated_bytes(with_conflicting_columns(docs_df)).collect()
    assert (row.doc_id, row.spans, row.kept) == (1, [], text.encode())


def test_handles_empty_input_and_rejects_short_window(spark):
    assert find_repeated_bytes(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_repeated_bytes(make_documents_df(spark, []), RepeatSettings(length=7))
