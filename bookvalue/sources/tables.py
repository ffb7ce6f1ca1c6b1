"""Read and write Parquet and CSV tables, validating inputs against a declared schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when

from bookvalue.sources.documents import exists
from bookvalue.sources.schemas import TABLES, Schema

# Standard CSV dialect: quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With a null marker that never occurs, an empty field reads as null but "" as an empty string.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "nullValue": "\0",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(rows: DataFrame, required_columns: Iterable[str]) -> None:
    actual_columns = set(rows.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"the input lacks the columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Match column name case and types to ``schema``, or fail. Extra columns pass through."""
    renames = {name: name.lower() for name in rows.columns if name.lower() in schema}
    rows = rows.withColumnsRenamed(renames)
    require_columns(rows, schema)
    casts = {
        name: _cast_column(name, source_type, schema[name])
        for name, source_type in rows.dtypes
        if schema.get(name, source_type) != source_type
    }
    return rows.withColumns(casts) if casts else rows


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    value = col(name)
    if source_type == "string":
        if target_type in ("int", "bigint"):
            # DataFrame libraries write integers as floats (3.0) when the column contains nulls.
            integer_part = left(value, length(value) - 2)
            value = when(value.endswith(".0"), integer_part).otherwise(value)
        value = when(col(name) != "", value)
    return value.cast(target_type)


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory with CSV files up to one level down."""
    if path.endswith(".parquet"):
        return False
    patterns = (f"{path}/{subdir}*.{{csv,csv.gz}}" for subdir in ("", "*/"))
    return path.endswith((".csv", ".csv.gz")) or any(
        exists(spark, pattern) for pattern in patterns
    )


def read_parquet_or_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, or read CSV files as string columns named by their shared header.

    Quoted fields may contain newlines, as written by :func:`write_csv`. Multiline CSV is not
    splittable, so each file is read by a single task: deliver large tables as many files.
    """
    if not is_csv_path(spark, path):
        return spark.read.parquet(path)
    return spark.read.csv(
        path, multiLine=True, recursiveFileLookup=True, **_CSV_READ_OPTIONS
    )


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet or CSV table and conform it to ``schema``."""
    return conform_to_schema(read_parquet_or_csv(spark, path), schema)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back, so that callers avoid recomputing it."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files, each with a header."""
    rows.write.csv(path, mode="overwrite", **_CSV_DIALECT)


def write_json_records(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON Lines files."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the standard tables from a data directory."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLES[name]
    )
