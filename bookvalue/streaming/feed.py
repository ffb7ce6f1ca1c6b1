"""Read landing directories of Parquet files as streams.

Late records must never be dropped, so these jobs use no watermark. Unbounded state is stored in
Parquet tables whose batch numbers follow the stream's. After a restart, Spark retries the
unfinished micro-batch, and the table writes are idempotent per batch.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from bookvalue.functions.numeric import or_zero
from bookvalue.sources.documents import count_matches, exists
from bookvalue.sources.schemas import Schema, to_ddl
from bookvalue.sources.scratch import new_scratch_path
from bookvalue.sources.tables import require_columns


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source: a landing directory and its trigger settings.

    Without ``poll_seconds``, a job processes all available files and returns, and its next run
    resumes from the checkpoint. With it, the job keeps running and polls at that interval.
    """

    landing: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Return the stream. Existing files are validated, as missing columns would read as null."""
        if exists(spark, f"{self.landing}/*.parquet"):
            require_columns(spark.read.parquet(self.landing), schema)
        reader = spark.readStream.schema(to_ddl(schema))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.landing
        )

    def run(
        self,
        stream_df: DataFrame,
        output_dir: str,
        process_batch: Callable[[int, DataFrame], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch(batch_number, batch_df)`` for each micro-batch.

        Batch numbers start at 1, because 0 is reserved for the initial state.
        """
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{output_dir}/stream_checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_id + 1, batch_df)
            )
        )
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay_log(spark: SparkSession, log_path: str, num_batches: int = 3) -> FileFeed:
    """Return a feed that replays a stored log in several batches, to backfill a streaming job.

    A multi-file log, partitioned or not, is read in place, in as many batches as its files allow.
    A file cannot be split across micro-batches, so a single-file log is first rewritten to the
    shared scratch directory in ``logged_at`` order.
    """
    landing_dir = log_path
    log_df = spark.read.parquet(log_path)
    num_files = len(log_df.inputFiles())
    if num_files < 2:
        landing_dir = new_scratch_path(spark, "landing")
        _write_in_arrival_order(log_df, landing_dir, num_batches)
        num_files = count_matches(spark, f"{landing_dir}/*.parquet")
    return FileFeed(
        landing_dir,
        files_per_batch=min(
            math.ceil(num_files / num_batches), FileFeed.files_per_batch
        ),
    )


def _write_in_arrival_order(
    log_df: DataFrame, landing_dir: str, num_intervals: int
) -> None:
    logged_micros = unix_micros("logged_at")
    min_micros, max_micros = log_df.agg(
        or_zero(F.min(logged_micros)), or_zero(F.max(logged_micros))
    ).first()
    span_micros = max_micros - min_micros + 1
    boundaries = [
        timestamp_micros(lit(min_micros + span_micros * i // num_intervals))
        for i in range(num_intervals + 1)
    ]
    for start, end in pairwise(boundaries):
        interval_df = log_df.filter(
            (col("logged_at") >= start) & (col("logged_at") < end)
        )
        interval_df.write.parquet(landing_dir, mode="append")
