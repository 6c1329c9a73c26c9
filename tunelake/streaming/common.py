"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunelake.sources.tables import read_or_empty


def source_path(path: str) -> str:
    """A path a file stream source accepts for a table stored as one file or as a folder.

    File stream sources list a directory; a one-entry glob on the last
    character selects exactly the given file or folder either way.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(path))


def _with_numbers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows under ``path/batch=<n>`` with the number of their batch."""
    return read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType(), True)]))


def batch_numbers(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The number of every batch that has rows, as ``batch``."""
    return _with_numbers(spark, path, schema).select("batch").distinct()


def batches_between(spark: SparkSession, path: str, schema: T.StructType, after: int, before: int | None = None) -> DataFrame:
    """Rows of the micro-batches after one batch and before another; other batches' folders are not read."""
    df = _with_numbers(spark, path, schema)
    df = df.filter(df["batch"] > after)
    if before is not None:
        df = df.filter(df["batch"] < before)
    return df.select(*schema.fieldNames())


def batches_before(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written under ``path/batch=<n>`` by earlier micro-batches (``n < batch_id``).

    A replayed batch therefore never sees its own earlier, uncommitted
    attempt, and overwriting its folder makes the replay harmless.
    """
    return batches_between(spark, path, schema, -1, batch_id)


def all_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _with_numbers(spark, path, schema).select(*schema.fieldNames())


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, with progress kept in ``checkpoint``, then stop."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
