"""Reading the corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.session import job_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
ASCII_SPACE = "\t\n\x0b\x0c\r "

_NO_ID = -(2**63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs only its running tasks.
    """
    path = job_folder(df.sparkSession, job)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_or_lowest(column: Column) -> Column:
    """A document id as a long; a missing id sorts before all others."""
    return F.coalesce(column.cast("long"), F.lit(_NO_ID))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(column) == F.length(column)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(plain, F.lower(column)).otherwise(F.translate(column, upper, upper.lower()))


def sha256_text(column: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(column, 256)
