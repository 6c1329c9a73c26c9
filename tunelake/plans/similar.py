"""Clusters of the similar-artist graph, and how close its artists are to those played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.graph import connected_components
from tunelake.operators.plays import distinct_plays
from tunelake.operators.walk import walk_with_restart
from tunelake.session import cut_lineage
from tunelake.sources.tables import Tables


def similar_artist_components(similar_artists: DataFrame) -> DataFrame:
    """Every artist name of the similar-artist graph with its cluster and the cluster size.

    Links are undirected; a cluster is named by its smallest name (code
    point order).  Names that occur only on rows with the other side NULL
    form clusters of their own.
    """
    names = (
        similar_artists.select(F.col("artist_name").alias("name"))
        .unionByName(similar_artists.select(F.col("similar_artist_name").alias("name")))
        .filter(F.col("name").isNotNull())
        .distinct()
    )
    labels = connected_components(similar_artists, "artist_name", "similar_artist_name")
    nodes = names.join(labels, names["name"] == labels["node"], "left").select(
        "name", F.coalesce(F.col("component"), F.col("name")).alias("component")
    )
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return nodes.join(sizes, on="component").select("name", "component", "size")


def similar_artist_rank(history: DataFrame, similar_artists: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every artist played or linked, by closeness to the artists played, over any number of links.

    ``score`` is the share of time that a walk along the links spends at the
    artist if it keeps starting over at a random play.  Scores sum to 1; an
    artist that no chain of links reaches from a played one has 0.
    """
    played = cut_lineage(
        distinct_plays(history).filter(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
    )
    links = similar_artists.select(F.col("artist_name").alias("src"), F.col("similar_artist_name").alias("dst")).dropna().distinct()
    scores = walk_with_restart(links, played.select(F.col("artist_name").alias("node"), F.col("plays").alias("weight")), damping)
    linked = links.select(F.explode(F.array("src", "dst")).alias("artist_name"), F.lit(0).cast("bigint").alias("plays"))
    names = played.unionByName(linked).groupBy("artist_name").agg(F.sum("plays").alias("plays"))
    ranked = names.join(scores, names["artist_name"] == scores["node"], "left").select(
        "artist_name", "plays", F.coalesce("score", F.lit(0.0)).alias("score")
    )
    if played.isEmpty():
        ranked = ranked.limit(0)
    return ranked.orderBy(F.desc("score"), "artist_name")


def run_similar_artist_components(spark: SparkSession, root: str) -> DataFrame:
    return similar_artist_components(Tables(spark, root).similar_artists)


def run_similar_artist_rank(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return similar_artist_rank(t.track_history, t.similar_artists)
