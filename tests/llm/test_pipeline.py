"""End-to-end pipeline tests on a synthetic corpus with a test case for every stage."""

import corpus_pipeline
from bookvalue.sources.tables import write_table
from tests.llm.corpora import (
    TextGenerator,
    collect_by_id,
    make_partitioned_df,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_data_dir(spark, data_dir, texts: list[tuple], items: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 2 else None, len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(20)]
    tables = {
        "documents": with_conflicting_columns(
            make_partitioned_df(spark, rows, DOCUMENTS_SCHEMA)
        ),
        "labels": make_partitioned_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": make_partitioned_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    generator = TextGenerator()
    clean_texts = [generator.text(150) for _ in range(29)] + [generator.text(20_000)]
    benchmark_text = generator.text(30)
    unique_text = generator.text(80)
    dirty_texts = {
        40: " | ".join(generator.words(3_000)),
        41: None,
        42: "",
        50: clean_texts[1],
        51: generator.edited(clean_texts[2], 1),
        60: f"{unique_text} {' '.join(clean_texts[3].split()[:60])}",
        70: f"{generator.text(40)} {benchmark_text}",
    }
    texts = [
        *enumerate(clean_texts),
        *dirty_texts.items(),
        (0, clean_texts[0]),
        (None, generator.text(99)),
    ]
    data_dir = write_data_dir(spark, tmp_path, texts, [(1, benchmark_text)])
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")

    id_diffs_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_table(stage(spark, docs_df, data_dir), f"{tmp_path}/{name}")
        assert docs_df.dtypes == source_df.dtypes
        id_diffs_by_stage.append(
            {row.doc_id for row in docs_df.collect()} ^ set(range(30))
        )
    assert id_diffs_by_stage == [{None, 50, 51, 60, 70}, {60, 70}, {60, 70}, {60}]
    retained_docs = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in collect_by_id(docs_df).items()
    }
    assert retained_docs == {
        doc_id: (text, len(text))
        for doc_id, text in [*enumerate(clean_texts), (60, f"{unique_text} ")]
    }

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {row.epoch for row in mixed_rows if row.source is None} == {1, 2, 3}
    assert all(row.text == retained_docs[row.doc_id][0] for row in mixed_rows)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], []))
    assert mixed_df.collect() == [] and mixed_df.columns[-1] == "epoch"
