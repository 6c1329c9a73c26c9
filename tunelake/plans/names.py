"""Artist names that probably mean one artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import empty_as_null
from tunelake.operators.likeness import similar_texts
from tunelake.operators.plays import distinct_plays
from tunelake.session import cut_lineage
from tunelake.sources.tables import Tables


def artist_name_variants(history: DataFrame, artist: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """Pairs of artist names that are spelled nearly alike, ignoring case and outer blanks.

    ``same_id`` says whether the two names occur with a common artist id,
    NULL when one of them never has an id.  ``plays_a`` and ``plays_b`` help to choose the name to keep.
    """
    artist_id = empty_as_null("artist_mbid").alias("artist_mbid")
    plays = distinct_plays(history).groupBy("artist_name", artist_id).agg(F.count(F.lit(1)).alias("plays"))
    untimed = history.filter(F.col("time_utc").isNull())
    unplayed = untimed.select("artist_name", artist_id).unionByName(artist.select("artist_name", artist_id))
    found = plays.unionByName(unplayed.distinct().withColumn("plays", F.lit(0).cast("bigint")))
    found = cut_lineage(
        found.filter(F.col("artist_name").isNotNull()).groupBy("artist_name", "artist_mbid").agg(F.sum("plays").alias("plays"))
    )
    form = F.trim(F.lower("artist_name"))
    names = cut_lineage(
        found.groupBy("artist_name")
        .agg(F.sum("plays").alias("plays"), (F.count("artist_mbid") > 0).alias("has_id"))
        .withColumn("form", form)
        .filter(F.col("form") != "")
    )
    near = cut_lineage(similar_texts(names, "form", min_likeness))
    forms = near.unionByName(near.select(F.col("text_b").alias("text_a"), F.col("text_a").alias("text_b"), "likeness"))
    same = names.select(F.col("form").alias("text_a"), F.col("form").alias("text_b"), F.lit(1.0).alias("likeness")).distinct()
    a = names.select(F.col("form").alias("text_a"), F.col("artist_name").alias("name_a"), F.col("plays").alias("plays_a"), F.col("has_id").alias("has_id_a"))
    b = names.select(F.col("form").alias("text_b"), F.col("artist_name").alias("name_b"), F.col("plays").alias("plays_b"), F.col("has_id").alias("has_id_b"))
    pairs = forms.unionByName(same).join(a, "text_a").join(b, "text_b").filter(F.col("name_a") < F.col("name_b"))

    ids = found.filter(F.col("artist_mbid").isNotNull())
    ids_a = ids.select(F.col("artist_name").alias("name_a"), "artist_mbid")
    ids_b = ids.select(F.col("artist_name").alias("name_b"), "artist_mbid")
    sharing = pairs.select("name_a", "name_b").join(ids_a, "name_a").join(ids_b, ["name_b", "artist_mbid"])
    sharing = sharing.select("name_a", "name_b", F.lit(True).alias("shared")).distinct()
    same_id = F.when(F.col("shared"), F.lit(True)).when(F.col("has_id_a") & F.col("has_id_b"), F.lit(False))
    return pairs.join(sharing, ["name_a", "name_b"], "left").select(
        "name_a", "name_b", "likeness", same_id.alias("same_id"), "plays_a", "plays_b"
    )


def run_artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return artist_name_variants(t.track_history, t.artist)
