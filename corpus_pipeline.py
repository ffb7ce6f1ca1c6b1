"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages preserve the document schema, except the last, which adds ``epoch``.

The first stage drops null and empty texts. The second drops rows with a null id and deduplicates
rows that share an id. A null source is treated like any other source, extra columns pass through
regardless of their names, and an empty input produces an empty mix.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from bookvalue.llm import decontamination, mixing, near_duplicates, passages, quality
from bookvalue.llm.queries import read, standard_mix_plan, load_trusted_ids
from bookvalue.session import build_session
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to the trusted set."""
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, load_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier ones, and drop documents left empty."""
    return passages.remove_repeated_passages(docs, length_column="n_chars")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source matches its target weight."""
    return mixing.mix_documents(docs, standard_mix_plan(mixing.document_sizes(docs)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, writing each stage to the shared scratch directory."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="where to write the mix; it must not exist yet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
