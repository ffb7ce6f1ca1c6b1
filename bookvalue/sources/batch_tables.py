"""Parquet tables that incremental jobs write one batch at a time.

Each batch is a ``batch=<number>`` directory that becomes visible once its commit file exists. If a
job fails mid-write, readers ignore the uncommitted directory and the next run overwrites it.
Committed batches are immutable, so a retried batch sees the same history as its first attempt.
Each table supports only one writer at a time.

Tables that are queried on every batch are partitioned by key bucket or by week. Each commit holds a
manifest of every partition's directories, so a batch reads one commit file and only the partitions
it needs.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)

from bookvalue.functions.periods import period_start
from bookvalue.functions.records import create_constant_df
from bookvalue.operators.joins import bloom_filter_rows
from bookvalue.sources.documents import (
    exists,
    list_matching_paths,
    read_document,
    write_document,
)
from bookvalue.sources.schemas import Schema, to_ddl
from bookvalue.sources.tables import write_table

BATCH_COLUMN = "batch"
PART_COLUMN = "part"
_COMMIT_FILE = "_commit.json"

# Manifest mapping each partition to the numbers of the batches that contain its rows.
_PartsByBatch = dict[int, list[int]]


@dataclass(frozen=True)
class BatchTable:
    """An append-only table."""

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the sorted committed batch numbers, optionally only those below ``before``."""
        commit_paths = list_matching_paths(
            self.spark, f"{self.path}/{BATCH_COLUMN}=*/{_COMMIT_FILE}"
        )
        batch_numbers = sorted(
            int(path.split("/")[-2].split("=")[1]) for path in commit_paths
        )
        return [number for number in batch_numbers if before is None or number < before]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def is_committed(self, batch_number: int) -> bool:
        return exists(self.spark, f"{self.folder(batch_number)}/{_COMMIT_FILE}")

    def last_notes(self, before: int | None = None) -> dict:
        """Return the latest commit metadata, optionally before a given batch, or ``{}`` if none."""
        previous_committed = before is not None and self.is_committed(before - 1)
        batch_numbers = [before - 1] if previous_committed else self.numbers(before)
        return (
            read_document(
                self.spark, f"{self.folder(batch_numbers[-1])}/{_COMMIT_FILE}"
            )
            if batch_numbers
            else {}
        )

    def append(self, batch_number: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch. Does nothing if the batch is already committed."""
        if not self.is_committed(batch_number):
            write_table(
                df.select(*self.schema), self.folder(batch_number), self.partition_by
            )
            self.commit(batch_number)

    def commit(self, batch_number: int, **metadata: object) -> None:
        document = {"schema": self.schema, **metadata}
        write_document(
            self.spark, f"{self.folder(batch_number)}/{_COMMIT_FILE}", document
        )

    def read(self, batch_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches, including the ``batch`` column."""
        batch_numbers = self.numbers() if batch_numbers is None else batch_numbers
        return self.read_folders([self.folder(number) for number in batch_numbers])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        schema = {**self.schema, BATCH_COLUMN: "bigint"}
        if not paths:
            return create_constant_df(self.spark, [], **schema).limit(0)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema)

    def folder(self, batch_number: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_number}"


@dataclass(frozen=True)
class _PartitionedBatches:
    """Partitioned batches. A partition is compacted once it spans ``compact_at`` batches."""

    batches: BatchTable
    part: Column
    compact_at: int

    def contents(self, before: int | None) -> _PartsByBatch:
        return dict(self.batches.last_notes(before).get("contents", ()))

    def touched_by(self, df: DataFrame) -> list[int]:
        return df.agg(collect_set(self.part)).first()[0]

    def written_by(self, batch_number: int) -> list[int]:
        paths = list_matching_paths(
            self.batches.spark, f"{self.batches.folder(batch_number)}/{PART_COLUMN}=*"
        )
        return [int(path.rpartition("=")[2]) for path in paths]

    def read(
        self, manifest: _PartsByBatch, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        return self.batches.read_folders(
            [
                f"{self.batches.folder(batch_number)}/{PART_COLUMN}={part}"
                for part in (manifest if partitions is None else partitions)
                for batch_number in manifest.get(part, ())
            ]
        )

    def write(
        self,
        batch_number: int,
        df: DataFrame,
        base_manifest: _PartsByBatch,
        merge: Callable[[DataFrame], DataFrame],
        **metadata: object,
    ) -> None:
        """Commit ``df`` on top of ``base_manifest``.

        ``merge`` takes the existing rows of the partitions due for compaction and combines them
        with ``df``.
        """
        if self.batches.is_committed(batch_number):
            return
        to_compact = {
            part: numbers
            for part, numbers in base_manifest.items()
            if len(numbers) >= self.compact_at
        }
        output_df = (merge(self.read(to_compact)) if to_compact else df).select(
            *self.batches.schema
        )
        writer = (
            output_df.withColumn(PART_COLUMN, self.part)
            .hint("rebalance", PART_COLUMN)
            .write
        )
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.batches.folder(batch_number), mode="overwrite", partitionBy=PART_COLUMN
        )
        manifest = {
            part: numbers
            for part, numbers in base_manifest.items()
            if part not in to_compact
        }
        manifest |= {
            part: [*manifest.get(part, ()), batch_number]
            for part in self.written_by(batch_number)
        }
        self.batches.commit(batch_number, contents=sorted(manifest.items()), **metadata)


class KeyedTable:
    """A table with one row per non-null key and last-write-wins semantics.

    An upsert writes only the changed rows, and a lookup reads only the buckets of the requested
    keys. A bucket is compacted once it spans ``snapshot_every`` batches. The bucket count is fixed
    by the first batch and defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        snapshot_every: int = 16,
        buckets: int | None = None,
    ) -> None:
        self.batches = BatchTable(spark, path, schema)
        self.key = list(key)
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.buckets = self.batches.last_notes().get("buckets", requested_buckets)
        self._hash = xxhash64(*(col(name).cast(schema[name]) for name in key))
        self.bucket = pmod(self._hash, lit(self.buckets)).cast("int")
        self._parts = _PartitionedBatches(self.batches, self.bucket, snapshot_every)

    def upsert(self, batch_number: int, df: DataFrame) -> None:
        """Upsert ``df`` as the given batch. It must have at most one row per key."""
        self._write(batch_number, df, self._parts.contents(before=batch_number))

    def replace(self, batch_number: int, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, as the given batch."""
        self._write(batch_number, df, {})

    def add(self, batch_number: int, increments_df: DataFrame) -> None:
        """Add the increments to the stored totals for each key, as the given batch."""
        measure_types = {
            name: dtype
            for name, dtype in self.batches.schema.items()
            if name not in self.key
        }
        sum_exprs = [
            F.sum(name).cast(dtype).alias(name) for name, dtype in measure_types.items()
        ]
        combined_df = increments_df.unionByName(
            self.lookup(increments_df, before=batch_number)
        )
        self.upsert(batch_number, combined_df.groupBy(self.key).agg(*sum_exprs))

    def buckets_written_by(self, batch_number: int) -> list[int]:
        return self._parts.written_by(batch_number)

    def read(
        self, before: int | None = None, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table or selected buckets, optionally as they were before the given batch."""
        manifest_entries = self._parts.contents(before).items()
        snapshot_df = self._parts.read(
            {part: numbers[:1] for part, numbers in manifest_entries}, buckets
        )
        changes_df = self._parts.read(
            {part: numbers[1:] for part, numbers in manifest_entries}, buckets
        )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").select(
            *self.batches.schema
        )
        return unchanged_df.unionByName(self._newest(changes_df))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only the rows whose key appears in ``keys_df``.

        A large key set hits every bucket, so a Bloom filter prunes rows before the join's shuffle.
        """
        versions_df = self._parts.read(
            self._parts.contents(before), self._parts.touched_by(keys_df)
        )
        versions_df = bloom_filter_rows(versions_df, keys_df, self._hash)
        return self._newest(
            versions_df.join(keys_df.select(self.key).distinct(), self.key, "left_semi")
        )

    def _write(
        self, batch_number: int, df: DataFrame, base_manifest: _PartsByBatch
    ) -> None:
        def merge(versions_df: DataFrame) -> DataFrame:
            unchanged_df = self._newest(versions_df).join(df, self.key, "left_anti")
            return unchanged_df.unionByName(df.select(unchanged_df.columns))

        self._parts.write(
            batch_number, df, base_manifest, merge, key=self.key, buckets=self.buckets
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(self.key).orderBy(desc(BATCH_COLUMN))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age", BATCH_COLUMN)
        )


class HistoryTable:
    """An append-only table that deduplicates records, however late a duplicate arrives.

    A duplicate has the same ``key`` and non-null ``time`` as the original. The table is partitioned
    by the UTC week of ``time``, so each batch is checked only against the weeks it has records for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: str,
        time: str,
        compact_at: int = 16,
    ) -> None:
        self.batches = BatchTable(spark, path, {**schema, "added_in": "bigint"})
        self.columns = list(schema)
        self.key = key
        self.time = time
        self._parts = _PartitionedBatches(
            self.batches, unix_date(period_start(time, "week")), compact_at
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Return the distinct records that were not added before the given batch.

        Unlike a streaming ``dropDuplicates``, this removes duplicates before the shuffle, so a
        heavily duplicated record does not skew a single task.
        """
        distinct_df = df.distinct()
        manifest = self._parts.contents(before)
        if not manifest:
            return distinct_df
        existing_df = self._parts.read(manifest, self._parts.touched_by(df))
        return distinct_df.join(existing_df, self.key, "left_anti")

    def append(self, batch_number: int, df: DataFrame) -> None:
        """Write rows from :meth:`unseen` as the given batch, unless it is already committed."""
        new_df = df.select(
            *self.columns, lit(batch_number).cast("bigint").alias("added_in")
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return new_df.unionByName(existing_df.drop(BATCH_COLUMN))

        base_manifest = self._parts.contents(before=batch_number)
        self._parts.write(
            batch_number, new_df, base_manifest, merge, key=self.key, time=self.time
        )

    def added_by(self, batch_number: int) -> DataFrame:
        return (
            self.batches.read([batch_number])
            .filter(col("added_in") == batch_number)
            .drop("added_in")
        )

    def read(self) -> DataFrame:
        """Read all records, each with the ``batch`` that added it."""
        stored_df = self._parts.read(self._parts.contents(before=None))
        return stored_df.drop(BATCH_COLUMN).withColumnRenamed("added_in", BATCH_COLUMN)


def has_committed_batches(spark: SparkSession, path: str) -> bool:
    return bool(BatchTable(spark, path, schema={}).numbers())


def read_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of any table type. Safe to call while a job is writing to it."""
    metadata = BatchTable(spark, path, schema={}).last_notes()
    if not metadata:
        raise FileNotFoundError(f"no batch has been committed to {path}")
    if "time" in metadata:
        return HistoryTable(
            spark, path, metadata["schema"], metadata["key"], metadata["time"]
        ).read()
    if "key" in metadata:
        return KeyedTable(spark, path, metadata["schema"], metadata["key"]).read()
    return BatchTable(spark, path, metadata["schema"]).read()
