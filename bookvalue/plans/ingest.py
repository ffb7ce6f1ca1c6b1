"""Jobs that ingest raw files line by line.

All parse results of a load are committed atomically to one table partitioned by ``status``. The
'ok' partition holds the typed records; the others form the quarantine, with the raw text and
rejection reason. Lines are keyed by file path and line number, so reloading a file is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from bookvalue.operators import parsing
from bookvalue.plans.inputs import read_lines
from bookvalue.sources.batch_tables import BatchTable
from bookvalue.sources.schemas import CAMPAIGN_FIELDS, Schema
from bookvalue.sources.scratch import materialize

CAMPAIGN_RECORDS = "campaign_records"

_LINE_KEY_SCHEMA = {"file_name": "string", "line_no": "int"}
_REJECTION_SCHEMA = {"reason": "string", "raw_line": "string"}


class IngestedLines:
    """Table of ingested lines and their parse status."""

    def __init__(self, spark: SparkSession, path: str, fields: Schema) -> None:
        schema = {**_LINE_KEY_SCHEMA, "status": "string", **fields, **_REJECTION_SCHEMA}
        self._table = BatchTable(spark, path, schema, partition_by=["status"])
        self._fields = fields

    def verdicts(self) -> DataFrame:
        return self._table.read().select(*_LINE_KEY_SCHEMA, "status", *self._fields)

    def records(self) -> DataFrame:
        """Return the successfully parsed, typed records."""
        return self.verdicts().filter(col("status") == parsing.OK).drop("status")

    def quarantine(self) -> DataFrame:
        rejected_lines = self._table.read().filter(col("status") != parsing.OK)
        return rejected_lines.select(*_LINE_KEY_SCHEMA, "status", *_REJECTION_SCHEMA)

    def unseen(self, lines: DataFrame) -> DataFrame:
        return parsing.data_lines(lines).join(
            self._table.read(), list(_LINE_KEY_SCHEMA), "left_anti"
        )

    def append(self, parsed_lines: DataFrame) -> None:
        self._table.append(self._table.next_number(), parsed_lines)


def open_campaign_lines(spark: SparkSession, base_dir: str) -> IngestedLines:
    """Open the table of lines that :func:`ingest_campaign_files` wrote to ``base_dir``."""
    return IngestedLines(spark, f"{base_dir}/{CAMPAIGN_RECORDS}", CAMPAIGN_FIELDS)


def open_prediction_lines(spark: SparkSession, base_dir: str) -> IngestedLines:
    """Open the table of lines that :func:`ingest_prediction_files` wrote to ``base_dir``."""
    return IngestedLines(
        spark, f"{base_dir}/prediction_records", parsing.PREDICTION_FIELDS
    )


def open_rejected_files(spark: SparkSession, base_dir: str) -> BatchTable:
    """Open the table of files :func:`ingest_prediction_files` rejected, with missing columns in ``lacks``."""
    schema = {"file_name": "string", "lacks": "array<string>"}
    return BatchTable(spark, f"{base_dir}/rejected_files", schema)


def ingest_campaign_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load semicolon-separated marketing files into ``campaign_records``."""
    lines_table = open_campaign_lines(spark, output)
    lines_table.append(
        parsing.parse_campaign_lines(lines_table.unseen(read_lines(spark, files)))
    )
    return lines_table.verdicts()


def ingest_prediction_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load the scoring tool's files into ``prediction_records``, parsing each by its own header.

    Files missing a required column are recorded in ``rejected_files``.
    """
    lines = read_lines(spark, files)
    layouts = materialize(parsing.prediction_layouts(lines))

    rejected_table = open_rejected_files(spark, output)
    newly_rejected = layouts.filter(size("lacks") > 0).join(
        rejected_table.read(), "file_name", "left_anti"
    )
    rejected_table.append(rejected_table.next_number(), newly_rejected)

    lines_table = open_prediction_lines(spark, output)
    lines_table.append(
        parsing.parse_prediction_lines(lines_table.unseen(lines), layouts)
    )
    return lines_table.verdicts()
