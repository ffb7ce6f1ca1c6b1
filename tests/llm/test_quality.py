"""Test quality metrics against a pure-Python reference and classification against held-out labels."""

import re
from collections import Counter

from bookvalue.llm import queries
from bookvalue.llm.corpus import WORD_PATTERN
from bookvalue.llm.quality import (
    QualityRules,
    fit_log_ratios,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_documents_df,
    edge_case_texts,
    make_partitioned_df,
    with_conflicting_columns,
)


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    generator = TextGenerator()
    texts = [
        *edge_case_texts(generator),
        "a\n \na\n \na \n\n😀 <b>\x0b\xa0|",
        "a a a a a",
        "a a a a a a",
    ]
    texts += [
        f"a b c d e {generator.text(filler_words)} a b c d e"
        for filler_words in (39, 40)
    ]
    texts += [generator.text(9), generator.text(10), generator.text(150_000)]
    actual = collect_by_id(evaluate_quality(make_documents_df(spark, texts), [0]))
    assert [actual[n][1:7] for n in sorted(actual)] == [
        reference_quality_metrics(t or "") for t in texts
    ]
    assert all(
        row.kept != row.base_failed and row.log_ratio == 0 for row in actual.values()
    )


def test_sample_documents_match_reference_without_python_udfs_or_shuffle(
    spark, small_tables, sample_texts
):
    quality_df = queries.quality_verdicts(spark, small_tables)
    actual = {row.doc_id: row[1:7] for row in quality_df.collect()}
    assert actual == {
        doc_id: reference_quality_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert not re.search(
        "Python|Arrow|Exchange", quality_df._jdf.queryExecution().simpleString()
    )


def test_classification_matches_held_out_labels(spark, medium_tables):
    docs_df, labels_df = (
        queries.read(spark, medium_tables, name) for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    )
    holdout_df = evaluate_quality(docs_df, log_ratios).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in holdout_df.filter("NOT base_failed").collect()
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 5
    assert confusion_matrix[1, False] + confusion_matrix[0, True] <= 2


def test_filter_matches_evaluation_and_preserves_rows(spark):
    generator = TextGenerator(syllables="ka lo mi")
    clean_rows = [(n, generator.text(100)) for n in range(40)]
    # Synthetic low-quality text: prose with symbols appended to its words.
    noisy_rows = [(n, "### ".join(generator.words(100))) for n in range(40, 50)]
    rows = [
        *clean_rows,
        *noisy_rows,
        clean_rows[30],
        (None, clean_rows[31][1]),
        (60, None),
    ]
    docs_df = with_conflicting_columns(
        make_partitioned_df(spark, rows, "doc_id long, text string")
    )
    log_ratios = fit_log_ratios(docs_df, docs_df.filter("doc_id < 20"))
    filtered_df = filter_by_quality(docs_df, log_ratios)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*range(40), 30, None]
    )
    assert evaluate_quality(docs_df, log_ratios).filter("kept").count() == 42
    assert (
        filter_by_quality(docs_df, log_ratios, QualityRules(min_log_ratio=-99)).count()
        == 52
    )


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs_df = make_documents_df(spark, ["some text"])
    empty_df = make_documents_df(spark, [])
    assert (
        set(fit_log_ratios(docs_df, empty_df))
        == set(fit_log_ratios(empty_df, docs_df))
        == {0}
    )
    assert evaluate_quality(empty_df, [0]).collect() == []
