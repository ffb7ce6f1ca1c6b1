"""Tests for language identification on held-out texts and edge cases."""

import zlib

import pytest

from bookvalue.llm import queries
from bookvalue.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    make_partitioned_df,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages.
TEXT_GENERATORS = {
    "aa": TextGenerator(1),
    "bb": TextGenerator(2, "zu pe ri gna"),
    "cc": TextGenerator(3, "да не ко 語"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generator.text(50), lang)
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(10)
    ]
    rows += [rows[0], (None, "aa"), ("123", "digits"), ("no label", None)]
    return fit_language_model(
        with_conflicting_columns(make_partitioned_df(spark, rows, LABELLED_SCHEMA))
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    labels_df = queries.read(spark, medium_tables).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, medium_tables)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and sum(is_correct) / len(is_correct) > 0.98


def test_handles_edge_case_texts(spark, model):
    # The last text starts in one language, but most of it is in another.
    mixed_text = (
        TEXT_GENERATORS["aa"].text(3_000) + " " + TEXT_GENERATORS["bb"].text(30_000)
    )
    texts = [
        None,
        "",
        "12 + 3 = 15!",
        "\0",
        TEXT_GENERATORS["cc"].text(2).upper(),
        "ZUPE ###",
        mixed_text,
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert [predictions[doc_id].lang_pred for doc_id in range(7)] == ["und"] * 4 + [
        "cc",
        "bb",
        "bb",
    ]
    assert [round(predictions[doc_id].score, 3) for doc_id in range(7)] == [0] * 4 + [
        1
    ] * 3


def test_prediction_depends_only_on_text(spark, model):
    rows = [(1, "q"), (1, "q"), (2, "kalo"), (None, "q"), (3, None), (4, "q")]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )
    predictions = identify_languages(docs_df.coalesce(1), model).collect()
    assert [row.doc_id for row in predictions] == [1, 1, 2, None, 3, 4]
    assert (
        len({predictions[i][1:] for i in (0, 1, 3, 5)}) == 1
        and 0 < predictions[0].score < 1
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_partitioned_df(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    )
    assert identify_languages(make_documents_df(spark, ["same"]), tied_model).first()[
        1:
    ] == ("a", 0.5)


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(make_partitioned_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_documents_df(spark, ["text"]), empty_model).first()[
        1:
    ] == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    labelled_df = make_partitioned_df(
        spark, [("text", lang) for lang in "abc"], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(labelled_df, bucket_bits=24)
