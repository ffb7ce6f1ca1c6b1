"""Queries that run each operator with production settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from bookvalue.llm import (
    cross_entropy,
    decontamination,
    language,
    main_text,
    mixing,
    passages,
    quality,
    repeated_bytes,
    spans,
)
from bookvalue.sources.tables import table_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def standard_mix_plan(sizes: DataFrame) -> DataFrame:
    """Plan a mix with the corpus's total word count, the standard weights and at most three epochs."""
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    sizes = mixing.document_sizes(read(spark, data_dir))
    return mixing.compute_mix_counts(sizes, standard_mix_plan(sizes))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read(spark, data_dir)
    return quality.evaluate_quality(
        docs, quality.fit_log_ratios(docs, load_trusted_ids(spark, data_dir))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    docs = read(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate passages and its text with those passages removed."""
    return passages.find_repeated_passages(read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matching items."""
    contamination = decontamination.measure_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        "longest_match_start",
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier 100-byte substrings, and hash the rest."""
    return repeated_bytes.find_repeated_bytes(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        spans.covered_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between trusted and full-corpus models."""
    target_ids = load_trusted_ids(spark, data_dir)
    return cross_entropy.cross_entropy_difference(read(spark, data_dir), target_ids)
