"""One run that carries the curator's tag lists through to the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.plays import distinct_plays, lookup, with_month
from tunelake.operators.series import fill_months, percent_of_total
from tunelake.plans.genre import active_genre_tags, build_genre_vocabulary, flag_artists_by_tags
from tunelake.session import job_folder
from tunelake.sources.tables import Tables, table_path, write_version


def genre_share_of_flags(history: DataFrame, flags: DataFrame) -> DataFrame:
    """Each month's genre share of plays under the artists' flags ``before`` and ``after`` a change."""
    counts = with_month(distinct_plays(history)).groupBy("month", "artist_mbid").agg(F.count(F.lit(1)).alias("n"))
    flagged = lookup(counts, flags, "artist_mbid", ["before", "after"])

    def plays(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(F.lit(0))).alias(flag)

    months = fill_months(flagged.groupBy("month").agg(plays("before"), plays("after"), F.sum("n").alias("all")))
    share = lambda flag: percent_of_total(F.col(flag), F.col("all")).alias(f"share_{flag}")
    return months.select("month", share("before"), share("after"))


def apply_genre_curation(spark: SparkSession, tables: Tables, write_to: str) -> DataFrame:
    """Rebuild the vocabulary and all artist flags from the curated lists, and restate the monthly shares.

    Writes new versions of ``genre_tags`` and ``artist`` under ``write_to``.
    Both follow from the tags and the lists alone, so a further run on the
    new artist table gives the same rows again.
    """
    vocabulary = build_genre_vocabulary(tables.artist_tags, tables.tag_overrides, manual=tables.read("manual_tags"))
    write_version(vocabulary, table_path(write_to, "genre_tags"))
    stored = spark.read.schema("tag string, source int, active boolean").parquet(table_path(write_to, "genre_tags"))

    artist = tables.artist
    flagged = flag_artists_by_tags(artist.withColumn("before", F.col("is_metal")), tables.artist_tags, active_genre_tags(stored))
    write_version(flagged.select(*artist.columns), table_path(write_to, "artist"))
    return genre_share_of_flags(tables.track_history, flagged.withColumnRenamed("is_metal", "after"))


def run_apply_genre_curation(spark: SparkSession, root: str) -> DataFrame:
    return apply_genre_curation(spark, Tables(spark, root), job_folder(spark, "genre_curation"))
