"""Streaming play loads and monthly counts.

Both jobs use ``foreachBatch`` with the stored tables as their state rather
than an unbounded state store: old backfills may arrive years late, so an
event-time watermark would drop them.  Each micro-batch compares only with
rows of earlier batches (and the stored history), writes its own
``batch=<id>`` folder with overwrite, and so a replayed batch after a
failure rewrites exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake import schemas
from tunelake.functions.columns import epoch_month
from tunelake.plans.enrichment import enrich, enriched_log_lines
from tunelake.plans.loads import in_same_months, not_yet_stored
from tunelake.schemas import PLAY_COLUMNS
from tunelake.session import cut_lineage, job_folder, use_utc
from tunelake.sources.landing import landed_plays
from tunelake.sources.tables import Tables, table_path
from tunelake.streaming.common import all_batches, batches_before, read_stream, run_until_caught_up


def stream_play_pages(
    spark: SparkSession,
    landing_path: str,
    stored: DataFrame,
    artist: DataFrame,
    artist_tags: DataFrame,
    track_details: DataFrame,
    history_out: str,
    log_out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new landed play once to ``history_out`` and its enriched line to ``log_out``.

    A play is new when neither the stored history nor an earlier batch holds
    a row equal in all columns but the artist id.  Returns all appended plays.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        landed = cut_lineage(landed_plays(batch).distinct())
        earlier = batches_before(spark, history_out, schemas.TRACK_HISTORY, batch_id)
        known = stored.select(*PLAY_COLUMNS).unionByName(earlier).filter(in_same_months(landed))
        new = not_yet_stored(landed, known)
        target = f"{history_out}/batch={batch_id}"
        new.write.mode("overwrite").parquet(target)
        appended = spark.read.schema(schemas.TRACK_HISTORY).parquet(target)
        lines = enriched_log_lines(enrich(appended, artist, artist_tags, track_details))
        lines.write.mode("overwrite").text(f"{log_out}/batch={batch_id}")

    stream = read_stream(spark, landing_path, schemas.API_LANDING, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(load_batch), checkpoint)
    return all_batches(spark, history_out, schemas.TRACK_HISTORY)


_PLAYS_PER_TASK = 250_000
SEEN_SCHEMA = T.StructType(list(schemas.TRACK_HISTORY.fields) + [T.StructField("month", T.DateType(), True)])
COUNT_SCHEMA = T.StructType([T.StructField("month", T.DateType(), True), T.StructField("plays", T.LongType(), True)])


def store_unseen_plays(spark: SparkSession, batch: DataFrame, batch_id: int, seen_out: str) -> DataFrame:
    """The distinct timed plays of a micro-batch that no earlier one held; they are stored at ``seen_out`` by month.

    Plays are moved once, to the task that compares them with earlier ones and writes their month.
    A month with many plays is shared by several tasks.
    """
    rows = batch.filter(F.col("time_utc").isNotNull()).select(*PLAY_COLUMNS).withColumn("month", epoch_month("time_utc"))
    # The batch's months, bounded by the calendar, prune the partitions of the stored rows.
    months = {row["month"]: row["count"] for row in rows.groupBy("month").count().collect()}
    earlier = batches_before(spark, seen_out, SEEN_SCHEMA, batch_id).filter(F.col("month").isin(list(months)))
    share = F.pmod(F.xxhash64(*PLAY_COLUMNS), F.lit(1 + max(months.values(), default=0) // _PLAYS_PER_TASK))
    columns = [*PLAY_COLUMNS, "month"]
    both = rows.withColumn("stored", F.lit(False)).unionByName(earlier.select(*columns, F.lit(True).alias("stored")))
    met = both.withColumn("share", share).repartition("month", "share").groupBy("share", *columns).agg(F.max("stored").alias("stored"))
    new = met.filter(~F.col("stored")).select(*columns)
    new.write.mode("overwrite").partitionBy("month").parquet(f"{seen_out}/batch={batch_id}")
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{seen_out}/batch={batch_id}")


def stream_plays_by_month(
    spark: SparkSession,
    history_path: str,
    seen_out: str,
    counts_out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep distinct timed plays per month current while rows are appended to the history.

    Rows already seen (in an earlier batch) are dropped against the
    ``seen_out`` table, read only for the months the batch touches; each
    batch writes its count increments to ``counts_out``.  Returns the
    current counts.
    """

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_unseen_plays(spark, batch, batch_id, seen_out)
        increments = fresh.groupBy("month").agg(F.count(F.lit(1)).alias("plays"))
        increments.write.mode("overwrite").parquet(f"{counts_out}/batch={batch_id}")

    stream = read_stream(spark, history_path, schemas.TRACK_HISTORY, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(count_batch), checkpoint)
    return current_month_counts(spark, counts_out)


def current_month_counts(spark: SparkSession, counts_out: str) -> DataFrame:
    """Monthly counts as of the last committed batch: the sum of every batch's increments."""
    increments = all_batches(spark, counts_out, COUNT_SCHEMA)
    return increments.groupBy("month").agg(F.sum("plays").cast("bigint").alias("plays"))


def run_stream_play_pages(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    work = job_folder(spark, "stream_play_pages")
    return stream_play_pages(
        spark,
        table_path(root, "api_landing"),
        t.track_history,
        t.artist,
        t.artist_tags,
        t.track_details,
        f"{work}/track_history",
        f"{work}/enriched_log",
        f"{work}/checkpoint",
    )


def run_stream_plays_by_month(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = job_folder(spark, "stream_plays_by_month")
    return stream_plays_by_month(
        spark, table_path(root, "track_history"), f"{work}/seen", f"{work}/counts", f"{work}/checkpoint"
    )
