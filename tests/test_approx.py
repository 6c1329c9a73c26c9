"""Approximate answers stay within their stated error bounds of the exact ones."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunelake.operators.plays import distinct_plays, with_month
from tunelake.plans.analyses import approx_distinct_artists_by_month, approx_top_artists
from tunelake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_artists_within_five_percent(spark, data_root, folder):
    history = Tables(spark, os.path.join(data_root, folder)).track_history
    exact = dict(
        with_month(distinct_plays(history))
        .filter(F.col("artist_mbid").isNotNull() & (F.col("artist_mbid") != ""))
        .groupBy("month").agg(F.count_distinct("artist_mbid")).collect()
    )
    got = dict(approx_distinct_artists_by_month(history).collect())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_top_artists_bounds(spark, data_root, folder):
    history = Tables(spark, os.path.join(data_root, folder)).track_history
    counts = Counter(r.artist_name for r in distinct_plays(history).collect() if r.artist_name is not None)
    k = 20
    kth = sorted(counts.values(), reverse=True)[k - 1]
    got = approx_top_artists(history, k).collect()
    assert len(got) <= k and [r.rank for r in got] == list(range(1, len(got) + 1))
    names = {r.artist_name for r in got}
    for r in got:
        assert abs(r.plays - counts[r.artist_name]) <= 0.01 * counts[r.artist_name]
        assert counts[r.artist_name] >= 0.98 * kth
    assert {n for n, c in counts.items() if c > 1.02 * kth} <= names
