"""Level changes against every possible division of small series; range counts against exact ones."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest

from tunelake.plans.sketches import add_day_summaries, count_in_ranges, run_listening_sketches
from tunelake.plans.turns import level_changes, listening_turns
from tunelake.session import job_folder
from tunelake.sources.tables import Tables

PLAYS = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"
TAGS = "artist_mbid string, artist_name string, tag string"


def best_division(series, penalty):
    def cost(cuts):
        ends = [0, *cuts, len(series)]
        sums = [(sum(series[a:b]), b - a) for a, b in zip(ends, ends[1:])]
        return penalty * len(cuts) - 2 * sum(s * math.log(s / m) for s, m in sums if s)

    every = [c for n in range(len(series)) for c in itertools.combinations(range(1, len(series)), n)]
    return min(every, key=lambda cuts: (round(cost(cuts), 7), len(cuts), cuts))


@pytest.mark.parametrize("penalty", [2.0, 20.0])
def test_cuts_are_the_best_of_all(penalty):
    draw = random.Random(5)
    for _ in range(60):
        series = [draw.choice([0, 0, 1, 4, 30]) for _ in range(draw.randint(1, 9))]
        at = np.flatnonzero(series)
        got = level_changes(at, np.asarray(series)[at], len(series), penalty)
        assert tuple(month for month, _, _ in got) == best_division(series, penalty), series


def test_turns_of_artists_and_tags(spark):
    def month(n):
        return int(dt.datetime(2019 + n // 12, n % 12 + 1, 3, tzinfo=dt.timezone.utc).timestamp())

    rows = [(month(n) + i, "a", "Alpha", None, None, None, None) for n in range(20) for i in range(1 if n < 12 else 40)]
    history = spark.createDataFrame([*rows, *rows, (None, "a", "Alpha", None, None, None, None)], PLAYS)
    tags = spark.createDataFrame([("a", "Alpha", "doom"), ("a", "Other", "doom"), ("", "Alpha", "none"), ("a", "Alpha", None)], TAGS)
    got = sorted(tuple(r) for r in listening_turns(history, tags).collect())
    assert got == [(kind, name, dt.date(2020, 1, 1), 1.0, 40.0) for kind, name in (("artist", "Alpha"), ("tag", "doom"))]
    assert listening_turns(history.limit(0), tags).count() == 0


def test_range_counts_are_close_and_late_plays_count(spark, data_root):
    history = Tables(spark, os.path.join(data_root, "sf0.01")).track_history
    plays = [r for r in history.collect() if r.time_utc is not None]
    path = job_folder(spark, "test_summaries")
    for part in (history.filter("time_utc % 3 > 0"), history.filter("time_utc % 3 = 0"), history.filter("time_utc % 3 = 0")):
        add_day_summaries(part, path)
    day = dt.date
    ranges = [(day(2010, 1, 1), day(2010, 12, 31)), (day(2011, 3, 5), day(2013, 7, 9)), (day(2012, 2, 29), day(2012, 2, 29)),
              (day(2012, 5, 9), day(2012, 6, 8)), (day(1, 1, 1), day(9999, 12, 31)), (day(1990, 1, 1), day(1991, 1, 1)), (day(2012, 5, 9), day(2012, 5, 1))]
    got = count_in_ranges(spark, path, spark.createDataFrame(ranges * 2, "first_day date, last_day date")).collect()
    assert len(got) == len(ranges)
    for first, last, artists, tracks in got:
        inside = [r for r in plays if first <= dt.datetime.fromtimestamp(r.time_utc, dt.timezone.utc).date() <= last]
        assert artists == pytest.approx(len({r.artist_name for r in inside} - {None}), rel=0.05)
        named = {(r.artist_name, r.track_name) for r in inside if r.artist_name is not None and r.track_name is not None}
        assert tracks == pytest.approx(len(named), rel=0.05)


def test_default_ranges_are_years(spark, data_root):
    rows = run_listening_sketches(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(rows) == len({r.last_day for r in rows}) > 200
    assert all(r.first_day.day == 1 and (r.last_day - r.first_day).days in (364, 365) for r in rows)
