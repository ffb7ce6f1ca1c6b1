"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_INIT_LOCK = threading.Lock()


def get_shared_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _INIT_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None)
                or create_local_scratch_dir(sc.master)
            )
        return sc.getCheckpointDir()


def create_local_scratch_dir(master: str) -> str:
    """Create a temporary fallback for the shared scratch directory. Only allowed in local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="bookvalue-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_shared_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once and return a DataFrame backed by a reliable checkpoint."""
    get_shared_scratch_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns. With the original IDs, Spark can fail to join
    # the checkpoint back to its source DataFrame.
    return df.toDF(*df.columns).checkpoint()
