"""Tests for passage deduplication against a brute-force comparison of passages sharing a shingle."""

from collections import defaultdict

import pytest

from bookvalue.llm import queries
from bookvalue.llm.passages import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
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


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_exact_duplicates(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Return the word positions of passages that exactly repeat an earlier, non-overlapping one."""
    first_occurrences, covered = {}, defaultdict(set)
    for doc_id, words in sorted(
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        for pos in range(len(words) - 49):
            first = first_occurrences.setdefault(
                tuple(words[pos : pos + 50]), (doc_id, pos)
            )
            if first <= (doc_id, pos - 50):
                covered[doc_id].update(range(pos, pos + 50))
    return covered


def reference_near_duplicates(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Return the word positions of near-duplicate passages, from first to last shared shingle."""
    inverted_index = defaultdict(list)
    passages = {}
    covered = defaultdict(set)
    for doc_id, words in sorted(
        (doc_id, tokenize(text)) for doc_id, text in texts.items()
    ):
        shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
        for pos in range(len(words) - 49):
            current = passages[doc_id, pos] = set(shingles[pos : pos + 46])
            # A near-duplicate lacks at most 20% of these shingles, so probing any ten will find it.
            for location in {
                location
                for shingle in list(current)[:10]
                for location in inverted_index[shingle]
            }:
                candidate = passages[location]
                if (
                    location <= (doc_id, pos - 50)
                    and len(current & candidate) / len(current | candidate) >= 0.8
                ):
                    shared_positions = [
                        i for i in range(pos, pos + 46) if shingles[i] in candidate
                    ]
                    covered[doc_id].update(
                        range(shared_positions[0], shared_positions[-1] + 5)
                    )
            for shingle in current:
                inverted_index[shingle].append((doc_id, pos))
    return covered


def test_finds_near_duplicate_passages_without_false_positives(scattered):
    generator, texts = TextGenerator(), []
    for length in range(60, 160, 5):
        passage = generator.words(length)
        shortened = passage[:30] + passage[31:]
        lengthened = [*passage[:40], "new", *passage[40:]]
        reworded = generator.edited(" ".join(passage), 2).split()
        for variant in (passage, reworded, shortened, lengthened):
            texts.append(
                " ".join(
                    generator.words(length % 23)
                    + variant
                    + generator.words(length % 17)
                )
            )
    texts += [
        generator.text(20) + " " + texts[0][:200] + " " + generator.text(40)
        for _ in range(5)
    ]
    generator.random.shuffle(texts)
    texts = dict(enumerate(texts))
    actual = collect_by_id(find_repeated_passages(make_documents_df(scattered, texts)))
    exact_duplicates = reference_exact_duplicates(texts)
    near_duplicates = reference_near_duplicates(texts)
    for doc_id, row in actual.items():
        assert (
            exact_duplicates[doc_id]
            <= covered_positions(row.spans)
            <= near_duplicates[doc_id]
        )
    assert (
        sum(row.n_removed for row in actual.values())
        >= 0.97 * sum(map(len, near_duplicates.values()))
        > 0
    )


def test_finds_exact_duplicate_when_earlier_texts_contain_all_its_shingles(spark):
    generator = TextGenerator()
    passage = generator.words(52)
    # The first texts contain the passage's shingles, but too spread out to be near-duplicates.
    decoy_words = [word for pos in range(48) for word in passage[pos : pos + 5] * 12]
    texts = [" ".join(decoy_words), " ".join(decoy_words[5:])]
    texts += [
        " ".join(generator.words(9) + passage[:30] + generator.words(60))
        for _ in range(9)
    ]
    texts += [
        " ".join(generator.words(60) + passage[22:] + generator.words(9))
        for _ in range(9)
    ]
    texts += [" ".join(["one", *passage]), " ".join(["two", "three", *passage, "four"])]
    actual = collect_by_id(find_repeated_passages(make_documents_df(spark, texts)))
    assert (actual[20].n_removed, actual[21].text) == (0, "two three four")


@pytest.mark.parametrize("tiling", [{}, {"tile_runs": 2}])
def test_finds_near_duplicates_composed_of_frequent_lines(scattered, tiling):
    # Synthetic boilerplate: lines occur separately, then together, then with one word changed.
    generator = TextGenerator()
    texts = []
    duplicate_ids = []
    for _ in range(6):
        passage = generator.words(50)
        for line in (passage[:25], passage[25:], passage[15:35]) * 3:
            texts.append(" ".join(generator.words(30) + line + generator.words(30)))
        for line in (passage[:35], passage[15:]):
            texts.append(" ".join(generator.words(8) + line + generator.words(8)))
        texts.append(" ".join(passage))
        for pos in (0, 3, 12, 24, 37, 49):
            duplicate_ids.append(len(texts))
            texts.append(
                " ".join([*passage[:pos], f"changed{len(texts)}", *passage[pos + 1 :]])
            )
    texts = dict(enumerate(texts))
    actual = collect_by_id(
        find_repeated_passages(
            make_documents_df(scattered, texts), PassageSettings(**tiling)
        )
    )
    near_duplicates = reference_near_duplicates(texts)
    assert sorted(near_duplicates) == duplicate_ids
    assert {
        doc_id: covered_positions(row.spans)
        for doc_id, row in actual.items()
        if row.spans
    } == near_duplicates


def test_finds_near_duplicate_within_repetitive_document(spark):
    words = TextGenerator().words(24) * 10
    words[150] = "changed"
    texts = {0: " ".join(words)}
    (row,) = find_repeated_passages(make_documents_df(spark, texts)).collect()
    assert (
        covered_positions(row.spans)
        == reference_near_duplicates(texts)[0]
        == set(range(50, 240))
    )


def test_handles_edge_cases_duplicates_and_high_frequency_passage(scattered):
    generator = TextGenerator()
    shared_passage = generator.text(55)
    texts = [*edge_case_texts(generator), "x", "la " * 300]
    texts += [f"{shared_passage}\n\n{generator.text(3)}  {shared_passage.title()}"]
    texts += [
        f"{generator.text(i % 7)}\n{shared_passage} {generator.text(i % 5)}"
        for i in range(60)
    ]
    texts += [texts[7], texts[7][20_000:]]
    texts = dict(enumerate(texts))
    actual = collect_by_id(find_repeated_passages(make_documents_df(scattered, texts)))
    exact_duplicates = reference_exact_duplicates(texts)
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        words, removed_positions = (texts[doc_id] or "").split(), covered_positions(
            row.spans
        )
        assert exact_duplicates[doc_id] <= removed_positions
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert (row.text or "").split() == [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]
    assert [actual[doc_id].text for doc_id in (0, 1, 3, 7, 9)] == [
        texts[doc_id] for doc_id in (0, 1, 3, 7, 9)
    ]
    assert (actual[6].text, actual[10].text) == ("la " * 50, "")


def test_deduplicates_passage_repeated_on_every_page_of_long_document(spark):
    passage = TextGenerator().text(50)
    pages = [
        " ".join(f"page{page}word{word}" for word in range(50)) for page in range(1_000)
    ]
    (row,) = find_repeated_passages(
        make_documents_df(spark, [f" {passage}\n".join(pages)])
    ).collect()
    assert len(row.spans) == len(pages) - 2
    assert row.text == f"{pages[0]} {passage}\n{' '.join(pages[1:])}"


def test_finds_all_exact_duplicates_in_sample_documents(
    spark, small_tables, sample_texts
):
    actual = collect_by_id(queries.repeated_passages(spark, small_tables))
    exact_duplicates = reference_exact_duplicates(sample_texts)
    assert actual.keys() == sample_texts.keys() and exact_duplicates
    assert all(
        exact_duplicates[doc_id] <= covered_positions(row.spans)
        for doc_id, row in actual.items()
    )


def test_removal_preserves_schema_and_drops_emptied_documents(spark):
    passage = TextGenerator().text(70)
    texts = [
        (1, passage),
        (1, passage),
        (2, f"own words {passage}"),
        (3, passage),
        (4, None),
    ]
    rows = [(*row, 999) for row in [*texts, (None, "no id")]]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    deduplicated_df = remove_repeated_passages(docs_df, length_column="n_chars")
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(deduplicated_df).items()
    }
    assert actual == {1: (passage, 999), 2: ("own words ", 10), 4: (None, 999)}


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert [
        row.text
        for row in find_repeated_passages(make_documents_df(spark, texts)).collect()
    ] == texts
