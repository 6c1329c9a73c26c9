"""Upserting landed artist lookups into an artist dimension as they arrive.

The dimension is keyed by the requested artist ``(artist_mbid,
artist_name)``, NULLs equal, and holds the values of the latest landing
per key (by ``fetched_at``, then ``landing_id``), whatever the arrival
order.  Each micro-batch writes, under its own ``batch=<id>`` folder, the
rows whose landing beats the current one for that key; the current
dimension is the latest row per key over all batch folders, so a late,
older landing never replaces a newer one and a replayed batch rewrites the
same folder.

Now and then the batches are compacted: the dimension so far is written as
one table version beside them, named for the last batch it holds.  Readers
take the newest version and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake import schemas
from tunelake.session import job_folder, use_utc
from tunelake.sources.landing import count_named, large_image, leaf_id, leaf_number, leaf_text, usable_landings
from tunelake.sources.tables import read_or_empty, table_path
from tunelake.streaming.common import batch_numbers, batches_between, read_stream, run_until_caught_up

KEY = ["artist_mbid", "artist_name"]
DIMENSION = T.StructType(
    [
        T.StructField("artist_mbid", T.StringType(), True),
        T.StructField("artist_name", T.StringType(), True),
        T.StructField("response_mbid", T.StringType(), True),
        T.StructField("listeners", T.LongType(), True),
        T.StructField("playcount", T.LongType(), True),
        T.StructField("yearformed", T.IntegerType(), True),
        T.StructField("image", T.StringType(), True),
        T.StructField("n_tags", T.IntegerType(), True),
        T.StructField("landing_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
OUTPUT = [f.name for f in DIMENSION.fields if f.name != "fetched_at"]


def artist_dimension_rows(landing: DataFrame) -> DataFrame:
    """Dimension values of every usable artist lookup, keyed by its request."""
    rows = usable_landings(landing, "artist_info")
    req, resp = F.col("request"), F.col("response")
    return rows.select(
        leaf_id(req, "$.artist_mbid").alias("artist_mbid"),
        leaf_text(req, "$.artist_name").alias("artist_name"),
        leaf_id(resp, "$.mbid").alias("response_mbid"),
        leaf_number(resp, "$.stats.listeners").alias("listeners"),
        leaf_number(resp, "$.stats.playcount").alias("playcount"),
        leaf_number(resp, "$.bio.yearformed", "int").alias("yearformed"),
        large_image(resp).alias("image"),
        count_named(resp, "$.tags.tag").alias("n_tags"),
        "landing_id",
        "fetched_at",
    )


def latest_per_request(rows: DataFrame) -> DataFrame:
    """The row of the latest landing per request key (NULL keys group together)."""
    values = [c for c in rows.columns if c not in KEY]
    best = F.max_by(F.struct(*values), F.struct("fetched_at", "landing_id")).alias("_b")
    return rows.groupBy(*KEY).agg(best).select(*KEY, "_b.*")


VERSIONED = T.StructType([*DIMENSION.fields, T.StructField("through", T.LongType(), True)])


def _versions(out: str) -> str:
    return f"{out.rstrip('/')}-versions"


def _last_version(spark: SparkSession, out: str) -> int:
    """The last batch that the newest version holds; -1 without a version."""
    last = read_or_empty(spark, _versions(out), VERSIONED).agg(F.max("through")).first()[0]
    return -1 if last is None else last


def dimension_rows(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The newest version and the batches after it, up to the batch ``before``."""
    last = _last_version(spark, out)
    columns = DIMENSION.fieldNames()
    version = read_or_empty(spark, _versions(out), VERSIONED).filter(F.col("through") == last).select(*columns)
    return version.unionByName(batches_between(spark, out, DIMENSION, last, before))


def compact_artist_dimension(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Write the dimension at ``out`` as one table version, the latest row per request key, and return it.

    ``before`` leaves out that batch and later ones.  Batches streamed
    afterwards merge into the version.  Without new batches nothing is
    written.  The batch folders stay; they may be archived once no reader
    uses an older version.
    """
    batches = batch_numbers(spark, out, DIMENSION)
    newest = (batches if before is None else batches.filter(F.col("batch") < before)).agg(F.max("batch")).first()[0]
    if newest is not None and newest > _last_version(spark, out):
        rows = latest_per_request(dimension_rows(spark, out, newest + 1))
        # An attempt that failed may have left this folder.  Rows that it wrote are the same, and repeats do no harm.
        rows.write.mode("append").parquet(f"{_versions(out)}/through={newest}")
    return current_dimension(spark, out)


def stream_artist_metadata(
    spark: SparkSession,
    landing_path: str,
    out: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    compact_every: int = 50,
) -> DataFrame:
    """Merge usable artist lookups into the dimension at ``out`` as they arrive; return the dimension.

    Every ``compact_every`` batches the ones before are compacted, so a batch
    reads one version and a bounded number of batch folders.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact_artist_dimension(spark, out, before=batch_id)
        incoming = latest_per_request(artist_dimension_rows(batch))
        current = latest_per_request(dimension_rows(spark, out, batch_id))
        cond = [F.col(f"i.{k}").eqNullSafe(F.col(f"c.{k}")) for k in KEY]
        newer = (F.col("c.fetched_at").isNull()) | (
            F.struct(F.col("i.fetched_at"), F.col("i.landing_id")) > F.struct(F.col("c.fetched_at"), F.col("c.landing_id"))
        )
        winners = incoming.alias("i").join(current.alias("c"), cond, "left").filter(newer).select("i.*")
        winners.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    stream = read_stream(spark, landing_path, schemas.API_LANDING, files_per_batch)
    run_until_caught_up(stream.writeStream.foreachBatch(merge_batch), checkpoint)
    return current_dimension(spark, out)


def current_dimension(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_request(dimension_rows(spark, out)).select(*OUTPUT)


def run_stream_artist_metadata(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    work = job_folder(spark, "stream_artist_metadata")
    return stream_artist_metadata(spark, table_path(root, "api_landing"), f"{work}/artist_dimension", f"{work}/checkpoint")
