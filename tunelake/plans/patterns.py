"""Sequences of artists that recur across listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelake.session import cut_lineage
from tunelake.sources.tables import Tables

#: Plays are put in order within stretches of this many seconds; only one row for each stretch is lined up as a whole.
STRETCH = 3600


def artist_changes(history: DataFrame, gap: int = 30) -> DataFrame:
    """Direct successions of two artists within a session: ``turn``, ``session``, ``before`` and ``artist_name``.

    A turn is a run of plays by one artist.  ``turn`` is the number of the
    second artist's turn; numbers follow one another exactly where turns do in a session, with
    no play without a name between them.
    """
    # Only these columns decide which artist comes next: plays equal in them are neighbours and change nothing.
    order = ["time_utc", "artist_mbid", "artist_name"]
    stretch = F.floor(F.col("time_utc") / F.lit(STRETCH)).alias("stretch")
    plays = history.filter(F.col("time_utc").isNotNull()).select(*order, stretch)
    # The join below asks for this filter on one side only; on both, the plays are moved once.
    plays = plays.filter(F.col("stretch").isNotNull()).repartition("stretch")
    inside = Window.partitionBy("stretch").orderBy(*[F.col(c).asc_nulls_first() for c in order])

    def with_steps(rows: DataFrame) -> DataFrame:
        """Adds whether a session ``opens``, a turn ``starts``, and by how much its number is higher (``step``)."""
        opens = F.col("last_time").isNull() | (F.col("time_utc") - F.col("last_time") > int(gap) * 60)
        follows = ~opens & F.col("before").isNotNull()
        starts = F.col("artist_name").isNotNull() & (~follows | (F.col("artist_name") != F.col("before")))
        step = F.when(starts & follows, 1).when(starts, 2).otherwise(0).cast("bigint")
        return rows.select("*", opens.cast("bigint").alias("opens"), (starts & follows).alias("changes"), step.alias("step"))

    lined = plays.select("*", F.lag("time_utc").over(inside).alias("last_time"), F.lag("artist_name").over(inside).alias("before"))
    stepped = with_steps(lined)
    # The first play of a stretch is judged by the last one of the stretch before.
    known = F.col("last_time").isNotNull()
    play = F.struct(*order)
    stretches = stepped.groupBy("stretch").agg(
        F.min(play).alias("head"),
        F.max(play).alias("tail"),
        F.sum(F.when(known, F.col("opens")).otherwise(0)).alias("more_sessions"),
        F.sum(F.when(known, F.col("step")).otherwise(0)).alias("more_turns"),
    )
    # One row for each hour with plays: bounded by the calendar, not by the plays.
    along = Window.partitionBy(F.lit(1)).orderBy("stretch")
    last = F.lag("tail").over(along)
    firsts = with_steps(
        stretches.select("stretch", "more_sessions", "more_turns", "head.*", last["time_utc"].alias("last_time"), last["artist_name"].alias("before"))
    )
    firsts = firsts.select(
        "stretch",
        F.col("before").alias("first_before"),
        F.col("changes").alias("first_changes"),
        (F.sum(F.col("opens") + F.col("more_sessions")).over(along) - F.col("more_sessions")).alias("first_session"),
        (F.sum(F.col("step") + F.col("more_turns")).over(along) - F.col("more_turns")).alias("first_turn"),
    )
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stepped.select(
        "stretch",
        "artist_name",
        "before",
        "changes",
        known.alias("known"),
        F.sum(F.when(known, F.col("opens")).otherwise(0)).over(so_far).alias("session"),
        F.sum(F.when(known, F.col("step")).otherwise(0)).over(so_far).alias("turn"),
    )
    return (
        numbered.join(firsts, "stretch")
        .filter(F.when(F.col("known"), F.col("changes")).otherwise(F.col("first_changes")))
        .select(
            (F.col("turn") + F.col("first_turn")).alias("turn"),
            (F.col("session") + F.col("first_session")).alias("session"),
            F.when(F.col("known"), F.col("before")).otherwise(F.col("first_before")).alias("before"),
            "artist_name",
        )
    )


def _recurring(found: DataFrame, parts: list[str], min_sessions: int) -> DataFrame:
    """The rows whose ``parts`` occur in enough sessions, with that number of ``sessions`` and a ``pattern`` number.

    A pattern's number is the first turn that it ends at, and only the row of that turn keeps the parts.
    """
    together = found.select("turn", "session", *parts).repartition(*parts)
    once = together.groupBy(*parts, "session").agg(F.min("turn").alias("turn"))
    counted = once.groupBy(*parts).agg(F.count(F.lit(1)).alias("sessions"), F.min("turn").alias("pattern"))
    is_first = F.col("turn") == F.col("pattern")
    return cut_lineage(
        together.join(counted.filter(F.col("sessions") >= int(min_sessions)), parts).select(
            "turn", "session", "pattern", F.when(is_first, F.col("sessions")).alias("sessions"), *[F.when(is_first, F.col(p)).alias(p) for p in parts]
        )
    )


def session_patterns(history: DataFrame, gap: int = 30, min_sessions: int = 2) -> DataFrame:
    """Every list of two or more artists heard in direct succession in at least ``min_sessions`` sessions.

    A list can only recur if the lists without its first and without its last
    artist do.  So each level joins the recurring lists of the level below that overlap in all but
    one artist, and the work follows what recurs, not all that was played.  Lists are told apart by
    the numbers of those two; their artists are put together once for each list.
    """
    found = _recurring(artist_changes(history, gap), ["before", "artist_name"], min_sessions)
    first = F.col("turn") == F.col("pattern")
    level = found.filter(first).select("pattern", F.array("before", "artist_name").alias("artists"), "sessions")
    patterns = level.select("artists", "sessions")
    while not found.isEmpty():
        shorter = found.select((F.col("turn") + 1).alias("turn"), F.col("pattern").alias("left"))
        longer = found.select("turn", "session", F.col("pattern").alias("right")).join(shorter, "turn")
        found = _recurring(longer, ["left", "right"], min_sessions)
        begin = level.select(F.col("pattern").alias("left"), F.col("artists")[0].alias("begin"))
        rest = level.select(F.col("pattern").alias("right"), F.col("artists").alias("rest"))
        level = cut_lineage(
            found.filter(first)
            .join(begin, "left")
            .join(rest, "right")
            .select("pattern", F.concat(F.array("begin"), "rest").alias("artists"), "sessions")
        )
        patterns = patterns.unionByName(level.select("artists", "sessions"))
    return patterns


def run_session_patterns(spark: SparkSession, root: str) -> DataFrame:
    return session_patterns(Tables(spark, root).track_history)
