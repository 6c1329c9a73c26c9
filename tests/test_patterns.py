"""Recurring artist sequences against a plain walk through all sessions."""

import os
import random
from collections import defaultdict

import pytest

from tunelake.plans.patterns import artist_changes, session_patterns
from tunelake.sources.tables import Tables

PLAYS = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"


def recurring(rows, gap=30, min_sessions=2):
    plays = sorted({tuple(r) for r in rows if r[0] is not None}, key=lambda r: tuple((v is not None, v or 0 if i == 0 else v or "") for i, v in enumerate(r)))
    sessions, before = [], None
    for play in plays:
        if before is None or play[0] - before > gap * 60:
            sessions.append([[]])
        before = play[0]
        runs = sessions[-1]
        if play[2] is None:
            runs.append([])
        elif not runs[-1] or runs[-1][-1] != play[2]:
            runs[-1].append(play[2])
    found = defaultdict(set)
    for number, runs in enumerate(sessions):
        for run in runs:
            for start in range(len(run)):
                for end in range(start + 2, len(run) + 1):
                    found[tuple(run[start:end])].add(number)
    return {artists: len(where) for artists, where in found.items() if len(where) >= min_sessions}


def as_dict(df):
    rows = df.collect()
    assert len(rows) == len({tuple(r.artists) for r in rows})
    return {tuple(r.artists): r.sessions for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_history(spark, data_root, folder):
    history = Tables(spark, os.path.join(data_root, folder)).track_history
    assert as_dict(session_patterns(history)) == recurring(history.collect())


def test_long_patterns_ties_and_gaps(spark):
    evenings = ["ABCDABCD", "XABCDAB", "AB-CD", "AABBCCDD", "CD"]
    rows = [(100_000 * n + 60 * (i // (1 if n < 2 else 2)), None, None if a == "-" else a, None, str(i), None, "") for n, e in enumerate(evenings) for i, a in enumerate(e)]
    history = spark.createDataFrame([*rows, *rows, (None, None, "A", None, None, None, None)], PLAYS)
    want = recurring(rows)
    assert max(map(len, want)) > 4
    assert as_dict(session_patterns(history)) == want
    assert as_dict(session_patterns(history, min_sessions=4)) == recurring(rows, min_sessions=4)
    assert session_patterns(history.limit(0)).count() == 0


def test_sessions_over_many_hours(spark):
    draw = random.Random(5)
    time, rows = 1_000_000, []
    for i in range(600):
        time += draw.choice([0, 60, 600, 1800, 1801, 1801 if i % 7 else 9000])
        rows.append((time, draw.choice([None, "", "m"]), draw.choice(["A", "A", "B", "C", None if i % 3 else "D"]), None, str(i % 2), None, ""))
    history = spark.createDataFrame(rows, PLAYS)
    assert as_dict(session_patterns(history)) == recurring(rows)
    assert as_dict(session_patterns(history, gap=0)) == recurring(rows, gap=0)
    assert as_dict(session_patterns(history, gap=120)) == recurring(rows, gap=120)


def test_plays_move_without_tracks_and_albums(spark, data_root):
    changes = artist_changes(Tables(spark, os.path.join(data_root, "sf0.001")).track_history)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "track_name" not in plan and "album_name" not in plan
