"""File jobs: dimension lookups as CSV and parsing of raw play logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunelake import schemas
from tunelake.session import job_folder
from tunelake.sources.logs import parse_play_log
from tunelake.sources.lookups import read_lookup, write_lookup
from tunelake.sources.tables import Tables

ARTIST_LOOKUP_COLUMNS = [f.name for f in schemas.ARTIST.fields]
TRACK_LOOKUP_COLUMNS = [f.name for f in schemas.TRACK_DETAILS.fields]


def export_artist_lookup(spark: SparkSession, artist: DataFrame, path: str) -> DataFrame:
    """Write the artist table as one headed CSV lookup and return the file read back."""
    write_lookup(artist, path, ARTIST_LOOKUP_COLUMNS)
    return read_lookup(spark, path, schemas.ARTIST)


def export_track_lookup(spark: SparkSession, track_details: DataFrame, path: str) -> DataFrame:
    """Write the track details table as one headed CSV lookup and return the file read back."""
    write_lookup(track_details, path, TRACK_LOOKUP_COLUMNS)
    return read_lookup(spark, path, schemas.TRACK_DETAILS)


def read_artist_lookup(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV artist lookup as a typed artist dimension."""
    return read_lookup(spark, path, schemas.ARTIST)


def run_export_artist_lookup(spark: SparkSession, root: str) -> DataFrame:
    return export_artist_lookup(spark, Tables(spark, root).artist, job_folder(spark, "artist_lookup"))


def run_export_track_lookup(spark: SparkSession, root: str) -> DataFrame:
    return export_track_lookup(spark, Tables(spark, root).track_details, job_folder(spark, "track_lookup"))


def run_read_play_log(spark: SparkSession, root: str) -> DataFrame:
    return parse_play_log(Tables(spark, root).play_log)
