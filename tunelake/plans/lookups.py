"""Storing landed lookups of similar tags and of artists' top tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake import schemas
from tunelake.functions.columns import empty_as_null
from tunelake.session import cut_lineage, job_folder
from tunelake.sources.landing import (
    flatten_similar_tag_responses,
    flatten_top_track_responses,
    json_type,
    leaf_id,
    leaf_text,
    usable_landings,
)
from tunelake.sources.tables import Tables, read_or_empty, write_version


def _new_ids(stored: DataFrame):
    """Unique ids above all stored ones."""
    top = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return F.lit(int(top) + 1) + F.monotonically_increasing_id()


def load_similar_tags(spark: SparkSession, landing: DataFrame, stored: DataFrame, append_to: str) -> DataFrame:
    """Append the landed tag-to-tag edges that are not stored yet, and return them.

    ``stored`` is the table at hand; edges appended under ``append_to`` by
    earlier runs count as stored too, so a rerun adds nothing.
    """
    known = stored.unionByName(read_or_empty(spark, append_to, schemas.XREF_SIMILAR_TAGS))
    edges = flatten_similar_tag_responses(landing).filter(F.col("tag_a").isNotNull()).select("tag_a", "tag_b").distinct()
    new = cut_lineage(edges.join(known, ["tag_a", "tag_b"], "left_anti"))
    new.select(_new_ids(known).alias("id"), "tag_a", "tag_b", F.current_timestamp().alias("created_date")).write.mode(
        "append"
    ).parquet(append_to)
    return new


def latest_top_tracks(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """The top-track table after a load: per artist the rows of its latest lookup, landed or stored.

    A lookup without tracks leaves its artist without rows.  Of two lookups
    of the same time the stored one counts, then the one that landed last.
    """
    artist = ["artist_mbid", "artist_name"]
    kind = json_type(F.col("response"))
    landed = (
        usable_landings(landing, "top_tracks")
        .filter(F.startswith(kind, F.lit("ARRAY")) | F.startswith(kind, F.lit("OBJECT")))
        .select(
            leaf_id(F.col("request"), "$.artist_mbid").alias("artist_mbid"),
            leaf_text(F.col("request"), "$.artist_name").alias("artist_name"),
            F.struct(F.col("fetched_at").alias("time"), F.lit(False).alias("stored"), "landing_id").alias("lookup"),
        )
    )
    own = stored.withColumn("artist_mbid", empty_as_null("artist_mbid")).withColumn(
        "lookup", F.struct(F.col("created_date").alias("time"), F.lit(True).alias("stored"), F.lit(0).cast("bigint").alias("landing_id"))
    )
    latest = landed.unionByName(own.select(*artist, "lookup")).groupBy(*artist).agg(F.max("lookup").alias("latest"))
    tracks = flatten_top_track_responses(landing).select("landing_id", "rank", "playcount")
    new = latest.filter(~F.col("latest.stored")).select(*artist, "latest.time", "latest.landing_id").join(tracks, "landing_id")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"l.{c}")) for c in artist] + [F.col("o.lookup") == F.col("l.latest")]
    kept = own.alias("o").join(latest.alias("l"), same, "left_semi")
    return kept.select("id", *artist, "rank", "playcount", "created_date").unionByName(
        new.select(_new_ids(stored).alias("id"), *artist, "rank", "playcount", F.col("time").alias("created_date"))
    )


def run_load_similar_tags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    landing = t.api_landing.unionByName(t.read("tag_landing"))
    return load_similar_tags(spark, landing, t.read("xref_similar_tags"), job_folder(spark, "xref_similar_tags"))


def run_load_artist_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Writes the table as a new version and returns it without the ids."""
    t = Tables(spark, root)
    path = write_version(latest_top_tracks(t.api_landing, t.read("artist_top_tracks")), job_folder(spark, "artist_top_tracks"))
    return spark.read.schema(schemas.ARTIST_TOP_TRACKS).parquet(path).drop("id")
