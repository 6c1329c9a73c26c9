"""Listening sessions kept current while plays are appended to the history.

The sessions are a table in batches.  Each micro-batch writes only the sessions that its new plays
touched, and an entry without plays for each one that was joined to an earlier session.  A session's newest entry
counts.  Plays may arrive years late, so nothing is held back for a watermark.

The artist names heard are rows of the same table, by the stretch of time they were heard in, which lies within one
session.  So no row grows with the length of a session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake import schemas
from tunelake.functions.columns import epoch_to_ts
from tunelake.session import job_folder, use_utc
from tunelake.sources.tables import read_or_empty, table_path
from tunelake.streaming.common import read_stream, run_until_caught_up
from tunelake.streaming.plays import store_unseen_plays

#: ``start`` and ``end`` in epoch seconds; ``whole`` marks a batch with every session.  Rows with a ``name`` say that it
#: was heard in the stretch from ``start`` on, the others are sessions.
ENTRY = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("plays", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("whole", T.BooleanType()),
])


def _stretch(time: str, gap: int) -> Column:
    """The start of the stretch as long as the gap that a time falls into."""
    return F.col(time) - F.pmod(time, F.lit(max(int(gap) * 60, 1)))


def _entries(spark: SparkSession, out: str, before: int | None) -> DataFrame:
    """The entries from the last complete batch on, each with its ``batch``."""
    rows = read_or_empty(spark, out, T.StructType([*ENTRY.fields, T.StructField("batch", T.LongType())]))
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    last = rows.filter("whole").agg(F.max("batch")).first()[0]
    return rows if last is None else rows.filter(F.col("batch") >= last)


def session_table(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The sessions as of the newest batch, or as of the one before batch ``before``."""
    newest = F.max_by(F.struct("end", "plays"), "batch").alias("newest")
    sessions = _entries(spark, out, before).filter("name IS NULL")
    return sessions.groupBy("start").agg(newest).select("start", "newest.*").filter("plays > 0")


def heard_names(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The distinct artist names of each stretch (``start``), as of the same batch as :func:`session_table`."""
    return _entries(spark, out, before).filter("name IS NOT NULL").select("start", "name").distinct()


def with_artists(sessions: DataFrame, heard: DataFrame, gap: int = 30) -> DataFrame:
    """Adds the number of different names ``heard`` in each session.

    Only stretches and session starts are lined up, whose number is bounded by the calendar.
    """
    opened = sessions.select(_stretch("start", gap).alias("stretch"), F.col("start").alias("session"))
    stretches = heard.select(F.col("start").alias("stretch")).distinct().withColumn("session", F.lit(None).cast("long"))
    in_time = Window.partitionBy(F.lit(1)).orderBy("stretch", F.col("session").asc_nulls_last())
    placed = opened.unionByName(stretches).select("stretch", F.col("session").isNull().alias("names"), F.last("session", ignorenulls=True).over(in_time).alias("session"))
    names = heard.join(placed.filter("names").select(F.col("stretch").alias("start"), "session"), "start").select("session", "name").distinct()
    artists = names.groupBy(F.col("session").alias("start")).agg(F.count(F.lit(1)).alias("artists"))
    return sessions.join(artists, "start", "left").fillna({"artists": 0})


def merge_into_sessions(sessions: DataFrame, plays: DataFrame, gap: int = 30) -> DataFrame:
    """The entries that change when new ``plays`` are added to ``sessions``: the touched ones, and those that are gone.

    Only starts and ends are lined up in time order.  Their number is bounded by the calendar, not by the plays: plays
    within one stretch as long as the gap are summed up first.
    """
    seconds = int(gap) * 60
    added = plays.groupBy(_stretch("time_utc", gap).alias("stretch")).agg(
        F.min("time_utc").alias("start"), F.max("time_utc").alias("end"), F.count(F.lit(1)).alias("plays")
    )
    parts = sessions.withColumn("new", F.lit(False)).unionByName(added.drop("stretch").withColumn("new", F.lit(True)))
    in_time = Window.partitionBy(F.lit(1)).orderBy("start", "end", "new")
    heard_until = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(heard_until.isNull() | (F.col("start") - heard_until > seconds), F.col("start"))
    lined_up = parts.select("start", "end", "new").withColumn("opened", opened).withColumn("session", F.max("opened").over(in_time))
    touched = lined_up.withColumn("touched", F.max("new").over(Window.partitionBy("session"))).filter("touched").select("start", "new", "session")
    changed = parts.join(touched, ["start", "new"])
    merged = changed.groupBy("session").agg(F.max("end").alias("end"), F.sum("plays").alias("plays"))
    gone = changed.filter("NOT new AND start != session").select("start", "end", F.lit(0).cast("long").alias("plays"))
    return merged.withColumnRenamed("session", "start").unionByName(gone)


def stream_listening_sessions(
    spark: SparkSession,
    history_path: str,
    seen_out: str,
    sessions_out: str,
    checkpoint: str,
    gap: int = 30,
    files_per_batch: int | None = None,
    complete_every: int = 50,
) -> DataFrame:
    """Keep the sessions at ``sessions_out`` current with the plays appended to the history; return them.

    A session ends when no play starts for more than ``gap`` minutes.  Repeated plays count once, also across batches
    (``seen_out`` holds the plays of earlier ones), and a late play extends a session, joins two or forms its own.
    Every ``complete_every`` batches one writes all sessions, so that readers need no older batch.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_unseen_plays(spark, batch, batch_id, seen_out)
        sessions = session_table(spark, sessions_out, batch_id)
        entries = merge_into_sessions(sessions, fresh, gap)
        heard = fresh.filter("artist_name IS NOT NULL").select(_stretch("time_utc", gap).alias("start"), F.col("artist_name").alias("name")).distinct()
        whole = batch_id > 0 and batch_id % complete_every == 0
        if whole:
            entries = sessions.join(entries, "start", "left_anti").unionByName(entries.filter("plays > 0"))
            heard = heard_names(spark, sessions_out, batch_id).unionByName(heard).distinct()
        entries.unionByName(heard, allowMissingColumns=True).withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{sessions_out}/batch={batch_id}")

    stream = read_stream(spark, history_path, schemas.TRACK_HISTORY, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return with_artists(session_table(spark, sessions_out), heard_names(spark, sessions_out), gap).select(
        epoch_to_ts("start").alias("session_start"), epoch_to_ts("end").alias("session_end"), "plays", "artists"
    )


def run_stream_listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = job_folder(spark, "stream_listening_sessions")
    return stream_listening_sessions(spark, table_path(root, "track_history"), f"{work}/seen", f"{work}/sessions", f"{work}/checkpoint")
