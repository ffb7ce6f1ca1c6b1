"""Small test corpora. All text is synthetic, including the low-quality text and near-duplicates."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count rank plan removals verdict other_id size spans class_id score kept "
    "n_words is_target digest weight position"
).split()


class TextGenerator:
    """Seeded random text generator with a synthetic vocabulary that includes non-ASCII words."""

    def __init__(
        self, seed: int = 0, syllables: str = "ka lo mi ren to shu é ba dor ün"
    ) -> None:
        self.random = random.Random(seed)
        parts = syllables.split()
        self.vocabulary = [
            a + b + c for a in parts for b in parts for c in ("", *parts)
        ]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` randomly chosen words replaced."""
        words = text.split()
        for pos in self.random.sample(range(len(words)), n_edits):
            words[pos] = self.text(1)
        return " ".join(words)


def edge_case_texts(generator: TextGenerator) -> list[str | None]:
    """Return null, empty, blank, tiny, repetitive and very long texts, and one very long word."""
    return [
        None,
        "",
        None,
        " \t\n",
        "x",
        "!?",
        "la " * 300,
        generator.text(12_000),
        "y" * 5_000,
    ]


def make_documents_df(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_partitioned_df(spark, list(rows), "doc_id long, text string")


def make_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a three-partition DataFrame, checkpointed so later scans need no Python worker."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schema
    ).checkpoint()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def covered_positions(spans: list) -> set[int]:
    """Return the positions covered by the spans, which must be sorted, disjoint and non-adjacent."""
    assert all(span.end < next_span.start for span, next_span in zip(spans, spans[1:]))
    return {pos for span in spans for pos in range(span.start, span.end)}
