"""Read and write small JSON documents and list paths on any Hadoop-compatible file system."""

import json
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    parse_json,
    schema_of_variant,
    when,
)


def _java_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark.sparkContext._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def _glob_status(spark: SparkSession, pattern: str) -> list[JavaObject]:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a path or glob pattern."""
    return len(_glob_status(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    return count_matches(spark, pattern) > 0


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def fingerprint(spark: SparkSession, pattern: str) -> list[list]:
    """Return paths, sizes and modification times, to detect an input that grew or was replaced.

    Directories have no stable modification time on object stores, so the time of the ``_SUCCESS``
    file is used instead.
    """
    filesystem, _ = _resolve_hadoop_path(spark, pattern)
    return [
        [
            status.getPath().toString(),
            filesystem.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime() if status.isFile() else None,
        ]
        for status in (
            *_glob_status(spark, pattern),
            *_glob_status(spark, f"{pattern}/_SUCCESS*"),
        )
    ]


def write_document(spark: SparkSession, path: str, document: dict) -> None:
    """Write compact JSON to a temporary file and rename it, so readers never see a partial write."""
    payload = json.dumps(
        document, separators=(",", ":"), ensure_ascii=False, allow_nan=False
    )
    filesystem, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(payload.encode())
    finally:
        stream.close()

    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    file_context_class = _java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(temp_path, target_path, rename_options)


def read_document(spark: SparkSession, path: str) -> dict:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def flatten_document(spark: SparkSession, path: str, depth: int) -> DataFrame:
    """Flatten a JSON file to one row per numeric or string value, up to ``depth`` levels deep.

    The ``path`` column concatenates object keys and array indices, as in
    ``gains/term_deposit/lift/0``, so two reports can be compared with a join.
    """
    nodes_df = spark.read.text(path, wholetext=True).select(
        array().cast("array<string>").alias("steps"), parse_json("value").alias("node")
    )
    for _ in range(depth):
        children_df = spark.tvf.variant_explode_outer(col("node").outer())
        path_segment = coalesce("key", col("pos").cast("string"))
        nodes_df = nodes_df.lateralJoin(children_df).select(
            array_append("steps", path_segment).alias("steps"),
            coalesce("value", "node").alias("node"),
        )
    node_type = schema_of_variant("node")
    is_string = node_type == "STRING"
    is_number = node_type.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return nodes_df.filter(is_string | is_number).select(
        array_join("steps", "/").alias("path"),
        when(is_number, col("node").try_cast("double")).alias("number_value"),
        when(is_string, col("node").cast("string")).alias("text_value"),
    )
