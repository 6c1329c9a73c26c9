"""The bucketed neighbour operator equals a plain global ordering, at any recursion depth."""

import random

import pytest

from tunelake.operators.sequence import with_neighbours
from tunelake.schemas import PLAY_COLUMNS

HISTORY = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"


def _rows():
    rnd = random.Random(5)
    rows = set()
    while len(rows) < 300:
        t = rnd.choice([rnd.randrange(0, 40), rnd.randrange(0, 5000), 86400 * rnd.randrange(0, 30)])
        name = rnd.choice(["A", "B", "C", None])
        rows.add((t, rnd.choice([None, "m1", "m2"]), name, None, rnd.choice(["x", "y", None]), None, None))
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


@pytest.mark.parametrize("bucket_seconds,fanout,levels", [(1, 2, 4), (7, 3, 2), (60, 1024, 2), (3600, 4, 0)])
def test_neighbours_equal_global_order(spark, bucket_seconds, fanout, levels):
    ordered = _rows()
    want = {}
    for i, r in enumerate(ordered):
        prev = ordered[i - 1][2] if i > 0 else None
        nxt = ordered[i + 1][2] if i + 1 < len(ordered) else None
        want[r] = (prev, nxt, i > 0, i + 1 < len(ordered))
    shuffled = list(ordered)
    random.Random(1).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, HISTORY)
    out = with_neighbours(df, ["artist_name"], bucket_seconds=bucket_seconds, fanout=fanout, levels=levels)
    got = {tuple(r[c] for c in PLAY_COLUMNS): (r.prev_artist_name, r.next_artist_name, r.has_prev, r.has_next) for r in out.collect()}
    assert got == want


def test_neighbours_dedupe_and_groups(spark):
    rows = [(10, None, "A", None, None, None, None), (10, None, "A", None, None, None, None), (20, None, "B", None, None, None, None)]
    df = spark.createDataFrame(rows, HISTORY).selectExpr("*", "'u1' AS listener")
    other = spark.createDataFrame([(15, None, "Z", None, None, None, None)], HISTORY).selectExpr("*", "'u2' AS listener")
    out = with_neighbours(df.unionByName(other), ["artist_name"], by=["listener"], dedupe=True).collect()
    got = sorted((r.listener, r.artist_name, r.prev_artist_name, r.next_artist_name) for r in out)
    assert got == [("u1", "A", None, "B"), ("u1", "B", "A", None), ("u2", "Z", None, None)]
