"""Read job inputs from stored tables or directly from files exported by upstream tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id

from bookvalue.assumptions import DEFAULT_SEED
from bookvalue.functions.periods import utc_midnight
from bookvalue.operators.ledger import coerce_numbers, with_probabilities
from bookvalue.operators.ordering import with_row_number
from bookvalue.operators.parsing import (
    CONFIDENCE_PREFIX,
    OK,
    data_lines,
    parse_campaign_lines,
)
from bookvalue.operators.valuation import simulated_rates
from bookvalue.sources.batch_tables import has_committed_batches, read_committed
from bookvalue.sources.schemas import (
    BOOK,
    CAMPAIGN_FIELDS,
    CONTACTS,
    FILE_LINES,
    PREDICTIONS,
    VALUATION_INPUT,
    Schema,
    subset,
)
from bookvalue.sources.tables import (
    MissingColumnsError,
    conform_to_schema,
    is_csv_path,
    read_parquet_or_csv,
)

_EXPORT_CLASS_COLUMN = "PredictedValue"
_EXPORT_COLUMN_MAPPING = {
    _EXPORT_CLASS_COLUMN: "predicted_value",
    "PredictionGroup": "prediction_group",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a Parquet table or from raw ``.csv`` files of any size.

    Raw files are identified by full path, since files in different directories may share a name.
    """
    if not is_csv_path(spark, path):
        return conform_to_schema(spark.read.parquet(path), FILE_LINES)
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("raw_line"),
    )
    numbered_lines = with_row_number(
        lines, ["block", "serial"], by=["file_name"], name="line_no"
    )
    return conform_to_schema(numbered_lines.select(*FILE_LINES), FILE_LINES)


def read_contacts(spark: SparkSession, path: str) -> DataFrame:
    """Read marketing records from a table, the semicolon-separated export, or its ingested records.

    A malformed line in the export fails the job. To skip such lines, run the ingest job, which
    quarantines them, and read its ``campaign_records`` instead.
    """
    if has_committed_batches(spark, path):
        contacts = with_contact_ids(
            read_committed(spark, path).filter(col("status") == OK)
        )
    elif is_csv_path(spark, path):
        contacts = with_contact_ids(
            parse_campaign_lines(data_lines(read_lines(spark, path)))
        )
        if (
            invalid_row := contacts.filter(col("status") != OK)
            .orderBy("contact_id")
            .first()
        ):
            raise ValueError(
                f"{invalid_row.file_name}, line {invalid_row.line_no}: {invalid_row.reason}"
            )
    else:
        required_schema = subset(
            CONTACTS, "contact_id", "contacted_at", *CAMPAIGN_FIELDS
        )
        return conform_to_schema(spark.read.parquet(path), required_schema)
    null_timestamp = lit(None).cast("timestamp")
    return contacts.select(
        "contact_id", *CAMPAIGN_FIELDS, null_timestamp.alias("contacted_at")
    )


def with_contact_ids(records: DataFrame) -> DataFrame:
    """Add a surrogate key in file and line order; the export is date-ordered but has no key or timestamp."""
    return with_row_number(records, ["file_name", "line_no"], name="contact_id")


def filter_contacts_before(contacts: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the contacts before a UTC date, for training. Raises if the filter removes all rows."""
    training_contacts = _require_contact_timestamps(contacts).filter(
        col("contacted_at") < utc_midnight(cutoff_date)
    )
    if training_contacts.isEmpty() and not contacts.isEmpty():
        raise ValueError(
            f"no contact was made before {cutoff_date}, so there is nothing to learn from"
        )
    return training_contacts


def filter_contacts_since(contacts: DataFrame, start_date: date) -> DataFrame:
    """Return the contacts on or after a UTC date."""
    return _require_contact_timestamps(contacts).filter(
        col("contacted_at") >= utc_midnight(start_date)
    )


def _require_contact_timestamps(contacts: DataFrame) -> DataFrame:
    if not contacts.filter(isnull("contacted_at")).isEmpty():
        raise ValueError("contacts without contacted_at cannot be chosen by date")
    return contacts


def read_predictions(
    spark: SparkSession,
    path: str,
    required_schema: Schema = VALUATION_INPUT,
    seed: int = DEFAULT_SEED,
    draw_rates: bool = False,
) -> DataFrame:
    """Read scored accounts from a table or the scoring tool's export, normalizing the export's headers.

    If the export lacks the revenue factor or the funding rate, the missing column is simulated
    using ``seed``. Set ``draw_rates`` to do the same for any other input.
    """
    df = read_parquet_or_csv(spark, path)
    if draw_rates or _EXPORT_CLASS_COLUMN in df.columns:
        df = conform_to_schema(
            _normalize_column_names(df), subset(required_schema, "customer_id")
        )
        rates = simulated_rates(seed)
        df = df.withColumns(
            {name: rates[name] for name in rates if name not in df.columns}
        )
    optional_columns = [
        name.lower() for name in df.columns if name.lower() in PREDICTIONS
    ]
    return conform_to_schema(
        df, subset(PREDICTIONS, *optional_columns) | required_schema
    )


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """Read a valued book from its table or from CSV files that may have been edited by hand.

    In CSV input, unparseable numbers become null, and probabilities are derived from the predicted
    class and confidence unless a survival probability is provided.
    """
    df = read_parquet_or_csv(spark, path)
    if is_csv_path(spark, path):
        numeric_columns = [name for name, dtype in BOOK.items() if dtype != "string"]
        df = with_probabilities(
            coerce_numbers(_normalize_column_names(df), numeric_columns)
        )
    int_columns = [
        name
        for name, dtype in df.dtypes
        if (dtype, BOOK.get(name)) == ("double", "int")
    ]
    return conform_to_schema(
        df.withColumns({name: col(name).try_cast("int") for name in int_columns}), BOOK
    )


def _normalize_column_names(df: DataFrame) -> DataFrame:
    column_mapping = {
        name: name.lower() for name in df.columns
    } | _EXPORT_COLUMN_MAPPING
    if _EXPORT_CLASS_COLUMN in df.columns:
        column_mapping[find_column_by_prefix(df, CONFIDENCE_PREFIX)] = (
            "prediction_confidence"
        )
    return df.toDF(*map(column_mapping.get, df.columns))


def find_column_by_prefix(df: DataFrame, prefix: str) -> str:
    """Return the first column name that starts with ``prefix``."""
    for name in df.columns:
        if name.startswith(prefix):
            return name
    raise MissingColumnsError(
        f"the input lacks a column whose name starts with {prefix}"
    )
