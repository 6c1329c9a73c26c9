"""Parsing play log lines as they arrive.

The stream applies the same parse as the batch job and writes to a Parquet
file sink; the sink's commit log and the checkpoint make each line appear
exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas
from tunelake.session import job_folder, use_utc
from tunelake.sources.logs import parse_play_log
from tunelake.sources.tables import table_path
from tunelake.streaming.common import read_stream, run_until_caught_up

STREAM_COLUMNS = [
    "source",
    "value",
    "malformed",
    "time_utc",
    "artist_mbid",
    "artist_name",
    "track_mbid",
    "track_name",
    "album_mbid",
    "album_name",
    "duration",
    "tags",
    "listeners",
    "is_metal",
]


def stream_play_log(
    spark: SparkSession, log_path: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse every arriving line into ``out`` and return the parsed table."""
    lines = read_stream(spark, log_path, schemas.PLAY_LOG, files_per_batch)
    parsed = parse_play_log(lines).select(*STREAM_COLUMNS)
    run_until_caught_up(parsed.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.schema(parsed.schema).parquet(out).select(*STREAM_COLUMNS)


def run_stream_play_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = job_folder(spark, "stream_play_log")
    return stream_play_log(spark, table_path(root, "play_log"), f"{work}/parsed", f"{work}/checkpoint")
