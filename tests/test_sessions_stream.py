"""Streamed sessions equal those of the whole history, in whatever order and batches plays arrive.  All plays are made up."""

import random
import tempfile

from tunelake import schemas
from tunelake.plans.listening import listening_sessions
from tunelake.streaming.sessions import stream_listening_sessions


def _append(spark, rows, folder):
    spark.createDataFrame(rows, schemas.TRACK_HISTORY).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_and_repeated_plays_over_restarts(spark):
    rng = random.Random(3)
    times = [rng.randrange(0, 400_000) for _ in range(300)] + [10**9, 10**9 + 1800, 10**9 + 3601, -5, None]
    plays = [(t, None, rng.choice(["a", "b", "A", None]), None, "t", None, "") for t in times]
    rng.shuffle(plays)
    work = tempfile.mkdtemp(prefix="sessions-")
    for start in range(0, len(plays), 80):
        # Each part repeats some plays of the one before; the stream stops after every part and starts again.
        _append(spark, plays[max(0, start - 10) : start + 80], f"{work}/history")
        got = stream_listening_sessions(
            spark, f"{work}/history", f"{work}/seen", f"{work}/sessions", f"{work}/checkpoint", complete_every=2
        )
        assert _rows(got) == _rows(listening_sessions(spark.read.parquet(f"{work}/history")))


def test_a_play_between_two_sessions_joins_them(spark):
    work = tempfile.mkdtemp(prefix="sessions-")
    found = []
    for times in ([0, 3000], [1500], []):
        _append(spark, [(t, None, "x", None, "t", None, "") for t in times], f"{work}/history")
        got = stream_listening_sessions(spark, f"{work}/history", f"{work}/seen", f"{work}/sessions", f"{work}/checkpoint")
        found.append([(r.plays, r.artists) for r in got.collect()])
    assert found == [[(1, 1), (1, 1)], [(3, 1)], [(3, 1)]]


def test_no_stored_row_grows_with_its_session(spark):
    work = tempfile.mkdtemp(prefix="sessions-")
    _append(spark, [(60 * i, None, f"artist {i % 900}", None, "t", None, "") for i in range(2000)], f"{work}/history")
    got = stream_listening_sessions(spark, f"{work}/history", f"{work}/seen", f"{work}/sessions", f"{work}/checkpoint")
    assert [(r.plays, r.artists) for r in got.collect()] == [(2000, 900)]
    stored = spark.read.parquet(f"{work}/sessions")
    assert stored.selectExpr("max(length(to_json(struct(*))))").first()[0] < 200
