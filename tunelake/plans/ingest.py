"""Ingest jobs: flatten landed API responses into table rows, and quarantine unusable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake.session import job_folder
from tunelake.sources import landing
from tunelake.sources.tables import Tables, write_version

QUARANTINE_SCHEMA = "landing_id bigint, method string, reason string, error_code int"


def run_flatten_play_pages(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_play_pages(Tables(spark, root).api_landing)


def run_flatten_artist_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_artist_responses(Tables(spark, root).api_landing)


def run_flatten_artist_tag_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_artist_tag_responses(Tables(spark, root).api_landing)


def run_flatten_similar_artist_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_similar_artist_responses(Tables(spark, root).api_landing)


def run_flatten_track_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_track_responses(Tables(spark, root).api_landing)


def run_flatten_similar_tag_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_similar_tag_responses(Tables(spark, root).api_landing)


def run_flatten_top_track_responses(spark: SparkSession, root: str) -> DataFrame:
    return landing.flatten_top_track_responses(Tables(spark, root).api_landing)


def run_validate_landing(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined landings to a side table and returns it."""
    quarantined = landing.validate_landing(Tables(spark, root).api_landing)
    path = write_version(quarantined, job_folder(spark, "landing_quarantine"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
