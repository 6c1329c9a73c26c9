"""Loads are idempotent, and streams equal their batch counterparts however input is split or restarted."""

import os
import tempfile

from pyspark.sql import functions as F

from tunelake.operators.plays import distinct_plays, with_month
from tunelake.sources.tables import Tables
from tunelake.streaming.artists import artist_dimension_rows, compact_artist_dimension, latest_per_request, stream_artist_metadata
from tunelake.streaming.plays import stream_plays_by_month


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, folder, parts):
    # Write the table as several files ordered by a key so they arrive as separate micro-batches.
    ordered = df.orderBy(*df.columns[:1])
    ordered.repartitionByRange(parts, df.columns[0]).write.parquet(folder)
    return folder


def test_stream_month_counts_ignore_repeats_in_later_batches(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="stream-months-")
    src = _split(t.track_history, f"{work}/history.parquet", 4)
    t.track_history.limit(500).write.mode("append").parquet(src)
    got = stream_plays_by_month(spark, src, f"{work}/seen", f"{work}/counts", f"{work}/ckpt", files_per_batch=1)
    want = with_month(distinct_plays(t.track_history)).groupBy("month").count()
    assert _rows(got) == _rows(want)


def test_stream_month_counts_write_plays_only_to_their_store(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    work = tempfile.mkdtemp(prefix="stream-months-")
    src = _split(t.track_history, f"{work}/history.parquet", 2)
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    stream_plays_by_month(spark, src, f"{work}/seen", f"{work}/counts", f"{work}/ckpt", files_per_batch=1)
    assert set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) == before


def test_stream_artist_dimension_keeps_latest_landing(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="stream-artists-")
    # Newest landings arrive first, so older ones come late and must not win.
    src = f"{work}/landing.parquet"
    t.api_landing.repartitionByRange(3, F.col("fetched_at").desc()).write.parquet(src)
    got = stream_artist_metadata(spark, src, f"{work}/dim", f"{work}/ckpt", files_per_batch=1)
    want = latest_per_request(artist_dimension_rows(t.api_landing)).drop("fetched_at")
    assert _rows(got) == _rows(want.select(*got.columns))


def test_compacted_artist_dimension_takes_later_batches(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    work = tempfile.mkdtemp(prefix="stream-artists-")
    src = f"{work}/landing.parquet"
    early = F.col("landing_id") % 3 > 0
    t.api_landing.filter(early).repartition(3, "landing_id").write.parquet(src)
    args = (spark, src, f"{work}/dim", f"{work}/ckpt")
    streamed = _rows(stream_artist_metadata(*args, files_per_batch=1, compact_every=2))
    assert _rows(compact_artist_dimension(spark, f"{work}/dim")) == streamed
    versions = sorted(os.listdir(f"{work}/dim-versions"))
    assert _rows(compact_artist_dimension(spark, f"{work}/dim")) == streamed
    assert sorted(os.listdir(f"{work}/dim-versions")) == versions != []
    t.api_landing.filter(~early).write.mode("append").parquet(src)
    got = stream_artist_metadata(*args)
    want = latest_per_request(artist_dimension_rows(t.api_landing)).select(*got.columns)
    assert _rows(got) == _rows(want)


def test_compaction_goes_on_after_a_failed_attempt(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    work = tempfile.mkdtemp(prefix="stream-artists-")
    src = f"{work}/landing.parquet"
    t.api_landing.write.parquet(src)
    streamed = _rows(stream_artist_metadata(spark, src, f"{work}/dim", f"{work}/ckpt"))
    os.makedirs(f"{work}/dim-versions/through=0/_temporary/0")  # what a write leaves that never finished
    assert _rows(compact_artist_dimension(spark, f"{work}/dim")) == streamed
    assert [name for name in os.listdir(f"{work}/dim-versions/through=0") if name.endswith(".parquet")]
