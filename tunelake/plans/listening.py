"""How listening unfolds: sessions, each listener's years, and artists to try next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.functions.columns import epoch_to_ts, ms_to_hours
from tunelake.operators.plays import distinct_plays, with_duration, with_year
from tunelake.sources.tables import Tables


def cell_of(gap: int) -> Column:
    """The start of the stretch of ``gap`` minutes that a play falls into."""
    return F.col("time_utc") - F.pmod("time_utc", F.lit(max(int(gap) * 60, 1)))


def session_starts(history: DataFrame, gap: int, by: Sequence[str] = ()) -> DataFrame:
    """``start`` of the session that each cell (``_cell``) with plays belongs to, for each ``by`` (named ``_by``).

    Plays of one cell are always in one session, so only the first and last
    time of each cell have to be lined up: that table is bounded by the calendar, not by the plays.
    """
    cells = (
        history.filter(F.col("time_utc").isNotNull())
        .groupBy(*by, cell_of(gap).alias("cell"))
        .agg(F.min("time_utc").alias("first"), F.max("time_utc").alias("last"))
    )
    order = Window.partitionBy(*(by or [F.lit(1)])).orderBy("cell")
    before = F.lag("last").over(order)
    opened = cells.withColumn("opened", F.when(before.isNull() | (F.col("first") - before > int(gap) * 60), F.col("first")))
    return opened.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("cell").alias("_cell"), F.max("opened").over(order).alias("start"))


def listening_sessions(history: DataFrame, gap: int = 30, by: Sequence[str] = ()) -> DataFrame:
    """Sessions of listening, separated by more than ``gap`` minutes without a play starting.

    Time is cut into cells as long as the gap, see :func:`session_starts`.
    ``by`` names columns, such as a listener, that have sessions of their own.
    """
    by = list(by)
    in_session = session_starts(history, gap, by)
    grain = distinct_plays(history, by).groupBy(*by, cell_of(gap).alias("cell"), "artist_name").agg(
        F.count(F.lit(1)).alias("n"), F.max("time_utc").alias("last")
    )
    same = F.col("cell") == F.col("_cell")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        grain.join(in_session, same)
        .groupBy(*by, "start")
        .agg(F.max("last").alias("end"), F.sum("n").alias("plays"), F.count_distinct("artist_name").alias("artists"))
        .select(*by, epoch_to_ts("start").alias("session_start"), epoch_to_ts("end").alias("session_end"), "plays", "artists")
    )


def listener_year_review(plays: DataFrame, track_details: DataFrame, listener: str = "listener") -> DataFrame:
    """Each listener's years: plays, hours, artists, artists new to them, and the artist they played most.

    ``plays`` is a shared history with a ``listener`` column beside the play
    columns.  Plays are counted per listener, year and artist first, so a
    very active listener is spread over many tasks.
    """
    tracks = with_year(distinct_plays(plays, [listener])).groupBy(listener, "yr", "artist_name", "track_mbid").agg(
        F.count(F.lit(1)).alias("n")
    )
    artists = with_duration(tracks, track_details).groupBy(listener, "yr", "artist_name").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("duration")).alias("ms")
    )
    # One row per year in each group.
    first_year = F.min("yr").over(Window.partitionBy(listener, "artist_name"))
    named = F.col("artist_name").isNotNull()
    favourite = F.when(named, F.struct(-F.col("n"), "artist_name"))
    return (
        artists.withColumn("new", named & (F.col("yr") == first_year))
        .groupBy(listener, "yr")
        .agg(
            F.sum("n").alias("plays"),
            ms_to_hours(F.sum("ms")).alias("hours"),
            F.count("artist_name").alias("artists"),
            F.count_if("new").alias("new_artists"),
            F.min_by("artist_name", favourite).alias("top_artist"),
            F.max(F.when(named, F.col("n"))).alias("top_artist_plays"),
        )
    )


def recommend_unheard_artists(history: DataFrame, similar_artists: DataFrame) -> DataFrame:
    """Artists never played that are similar to played ones, by how much those are played."""
    played = distinct_plays(history).filter(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("plays")
    )
    links = similar_artists.select("artist_name", "similar_artist_name").dropna().distinct()
    heard = played.select(F.col("artist_name").alias("similar_artist_name"))
    return (
        links.join(played, "artist_name")
        .join(heard, "similar_artist_name", "left_anti")
        .groupBy(F.col("similar_artist_name"))
        .agg(
            F.sum("plays").alias("score"),
            F.count(F.lit(1)).alias("similar_to"),
            F.min_by("artist_name", F.struct(-F.col("plays"), "artist_name")).alias("because_of"),
        )
        .withColumnRenamed("similar_artist_name", "artist_name")
        .orderBy(F.desc("score"), "artist_name")
    )


def run_listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    return listening_sessions(Tables(spark, root).track_history)


def run_recommend_unheard_artists(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return recommend_unheard_artists(t.track_history, t.similar_artists)
