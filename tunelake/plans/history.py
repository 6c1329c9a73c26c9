"""Maintenance of the play table and its metadata work lists.

Parquet files cannot be updated in place, so every change (deduplication,
rewind, id backfill, conforming) is a pure transform whose result is written
as a new table version; the job never overwrites the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake import schemas
from tunelake.functions.columns import empty_as_null, epoch_month, epoch_to_ts
from tunelake.operators.plays import timed_plays
from tunelake.schemas import PLAY_COLUMNS
from tunelake.session import job_folder
from tunelake.sources.tables import Tables, write_version

ID_COLUMNS = ("artist_mbid", "track_mbid", "album_mbid")

CONFORMED_HISTORY = T.StructType(
    list(schemas.TRACK_HISTORY.fields)
    + [T.StructField("ts", T.TimestampType(), True), T.StructField("month", T.DateType(), True)]
)


def conform_history(history: DataFrame) -> DataFrame:
    """Typed plays with empty ids as NULL, plus event time ``ts`` and UTC ``month``; no row dropped."""
    out = history.select(
        *[empty_as_null(c).alias(c) if c in ID_COLUMNS else F.col(c) for c in PLAY_COLUMNS],
    )
    return out.withColumn("ts", epoch_to_ts("time_utc")).withColumn("month", epoch_month("time_utc"))


def store_conformed_history(history: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> str:
    """Write conformed plays partitioned by month; untimed rows land in the NULL-month partition.

    Rows are brought together by month first, so a task opens few files; a
    hot month is split over several tasks.
    """
    conformed = conform_history(history)
    (
        conformed.hint("rebalance", "month").write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("month")
        .parquet(path)
    )
    return path


def conform_artist(artist: DataFrame) -> DataFrame:
    """Artist rows in the fixed schema: empty text as NULL and ``is_metal`` defaulting to false."""
    cols = []
    for field in schemas.ARTIST.fields:
        c = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        if field.name == "is_metal":
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(field.name))
    return artist.select(*cols)


def dedupe_history(history: DataFrame) -> DataFrame:
    """Distinct rows over all seven columns (NULLs equal, text exact); untimed rows kept."""
    return history.select(*PLAY_COLUMNS).distinct()


def rewind_history(history: DataFrame, cutoff: int) -> DataFrame:
    """Rows before ``cutoff``, plus rows without a time; repeats stay repeated."""
    t = F.col("time_utc")
    return history.select(*PLAY_COLUMNS).filter((t < F.lit(int(cutoff))) | t.isNull())


def high_watermark(history: DataFrame) -> DataFrame:
    """The latest stored play time, 0 for an empty table or one without timed rows."""
    return history.agg(F.coalesce(F.max("time_utc"), F.lit(0).cast("bigint")).alias("watermark"))


def unresearched_artists(history: DataFrame, artist: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs of the history unknown to the artist table by id and by name."""
    pairs = history.select(empty_as_null("artist_mbid").alias("artist_mbid"), "artist_name").distinct()
    known_ids = artist.select("artist_mbid").filter(F.col("artist_mbid").isNotNull())
    known_names = artist.select("artist_name").filter(F.col("artist_name").isNotNull())
    return pairs.join(known_ids, on="artist_mbid", how="left_anti").join(known_names, on="artist_name", how="left_anti").select(
        "artist_mbid", "artist_name"
    )


def unresearched_tracks(history: DataFrame, track_details: DataFrame) -> DataFrame:
    """Distinct (id, artist, track) of played tracks whose id has no track details row."""
    played = (
        history.filter(F.col("track_mbid").isNotNull() & (F.col("track_mbid") != ""))
        .select("track_mbid", "artist_name", "track_name")
        .distinct()
    )
    known = track_details.select("track_mbid").filter(F.col("track_mbid").isNotNull())
    return played.join(known, on="track_mbid", how="left_anti")


def artist_ids_by_name(artist: DataFrame) -> DataFrame:
    """Names whose artist rows carry exactly one distinct non-empty id, with that id."""
    ids = artist.filter(F.col("artist_name").isNotNull() & F.col("artist_mbid").isNotNull() & (F.col("artist_mbid") != ""))
    return (
        ids.groupBy("artist_name")
        .agg(F.min("artist_mbid").alias("_id"), F.max("artist_mbid").alias("_id2"))
        .filter(F.col("_id") == F.col("_id2"))
        .select("artist_name", F.col("_id").alias("resolved_mbid"))
    )


def backfill_artist_ids(history: DataFrame, artist: DataFrame) -> DataFrame:
    """Every history row; a missing artist id is filled when its exact name resolves to one id.

    Only rows that lack an id take part in the join; rows with an id pass
    straight through, so a hot artist with an id never reaches the shuffle.
    """
    missing = F.col("artist_mbid").isNull() | (F.col("artist_mbid") == "")
    rows = history.select(*PLAY_COLUMNS)
    keep = rows.filter(~missing)
    fill = rows.filter(missing).join(artist_ids_by_name(artist), on="artist_name", how="left")
    filled = fill.select(
        *[
            F.coalesce(F.col("resolved_mbid"), F.col("artist_mbid")).alias(c) if c == "artist_mbid" else F.col(c)
            for c in PLAY_COLUMNS
        ]
    )
    return keep.unionByName(filled)


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def history_quality_report(history: DataFrame, artist: DataFrame, track_details: DataFrame) -> DataFrame:
    """Data-quality counts of the play table, one ``(metric, value)`` row each.

    Row, repeat, missing-value and tie counts all come from one aggregation
    of the distinct rows with their multiplicity, so the table is shuffled
    once for them.
    """
    grouped = history.groupBy(*PLAY_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    timed = F.col("time_utc").isNotNull()
    counts = grouped.agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(~timed, F.col("c")).otherwise(F.lit(0))).alias("untimed_rows"),
        F.sum(F.when(_blank("artist_mbid"), F.col("c")).otherwise(F.lit(0))).alias("missing_artist_id"),
        F.sum(F.when(_blank("track_mbid"), F.col("c")).otherwise(F.lit(0))).alias("missing_track_id"),
        (F.count_if(timed) - F.count_distinct("time_utc")).alias("tied_times"),
    ).select("*", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
    ua = unresearched_artists(history, artist).agg(F.count(F.lit(1)).alias("unresearched_artists"))
    ut = unresearched_tracks(history, track_details).agg(F.count(F.lit(1)).alias("unresearched_tracks"))

    def metrics(df: DataFrame) -> DataFrame:
        """The columns of a one-row table as rows."""
        value = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("value")
        return df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), value(name)) for name in df.columns])))

    return metrics(counts).unionByName(metrics(ua)).unionByName(metrics(ut))


# ---------------------------------------------------------------------------
# Runners: write the new version under the session's shared work folder and return it


def run_conform_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = store_conformed_history(t.track_history, job_folder(spark, "track_history_conformed"))
    return spark.read.schema(CONFORMED_HISTORY).parquet(path).select(*[f.name for f in CONFORMED_HISTORY.fields])


def run_conform_artist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = write_version(conform_artist(t.artist), job_folder(spark, "artist"))
    return spark.read.schema(schemas.ARTIST).parquet(path)


def run_dedupe_track_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = write_version(dedupe_history(t.track_history), job_folder(spark, "track_history"))
    return spark.read.schema(schemas.TRACK_HISTORY).parquet(path)


def default_rewind_cutoff(history: DataFrame) -> int:
    """The first second of the newest month with plays: rewinding it reloads that month."""
    row = timed_plays(history).agg(F.max(epoch_month("time_utc")).alias("m")).select(F.unix_timestamp(F.col("m").cast("timestamp")).alias("s")).first()
    return 0 if row is None or row[0] is None else int(row[0])


def run_rewind_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cutoff = default_rewind_cutoff(t.track_history)
    path = write_version(rewind_history(t.track_history, cutoff), job_folder(spark, "track_history"))
    return spark.read.schema(schemas.TRACK_HISTORY).parquet(path)


def run_high_watermark(spark: SparkSession, root: str) -> DataFrame:
    return high_watermark(Tables(spark, root).track_history)


def run_unresearched_artists(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unresearched_artists(t.track_history, t.artist)


def run_unresearched_tracks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unresearched_tracks(t.track_history, t.track_details)


def run_backfill_artist_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    path = write_version(backfill_artist_ids(t.track_history, t.artist), job_folder(spark, "track_history"))
    return spark.read.schema(schemas.TRACK_HISTORY).parquet(path)


def run_history_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    report = history_quality_report(t.track_history, t.artist, t.track_details)
    path = write_version(report.coalesce(1), job_folder(spark, "history_quality"))
    return spark.read.schema("metric string, value bigint").parquet(path)
