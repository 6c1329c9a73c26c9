"""One table of play counts for every drill-down."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.functions.columns import epoch_date
from tunelake.operators.plays import distinct_plays
from tunelake.sources.tables import Tables

DIMENSIONS = ("yr", "mon", "artist_name", "tag")


def listening_cube(history: DataFrame, artist_tags: DataFrame) -> DataFrame:
    """Plays by year, month, artist and tag with all subtotals; ``dims`` names what a row is counted by.

    Plays are first added up per month, artist and id, so the 16 groupings
    are made of those sums, not of plays.  An artist with several tags has
    one row per tag; only the first of them counts where tags don't matter.
    """
    day = epoch_date("time_utc")
    plays = distinct_plays(history).groupBy(F.year(day).alias("yr"), F.month(day).alias("mon"), "artist_name", "artist_mbid").agg(
        F.count(F.lit(1)).alias("n")
    )
    tags = artist_tags.filter((F.col("artist_mbid") != "") & F.col("tag").isNotNull()).groupBy("artist_mbid").agg(F.collect_set("tag").alias("tags"))
    tagged = plays.join(tags, "artist_mbid", "left").select("yr", "mon", "artist_name", "n", F.posexplode_outer("tags").alias("place", "tag"))
    first = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("n"))

    choices = [[F.col(c) for c in chosen] for size in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, size)]
    counted = tagged.groupingSets(choices, *DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS]).alias("dims"),
        F.when(F.grouping("tag") == 0, F.sum("n")).otherwise(F.sum(first)).alias("plays"),
    )
    return counted.select("dims", *DIMENSIONS, "plays")


def run_listening_cube(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return listening_cube(t.track_history, t.artist_tags)
