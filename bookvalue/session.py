"""SparkSession setup for the CLI and concurrent Spark job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds a shuffle in a later stage.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per customer, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Jobs repeat the same steps per fold or batch, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "bookvalue", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts are left to the deployment."""
    merged_settings = SESSION_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order.

    Actions inherit the caller's job group. On failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
