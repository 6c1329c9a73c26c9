"""Analyses of a shared history give each listener what they give for that listener's plays alone."""

import os

import pytest
from pyspark.sql import functions as F

from tunelake.plans import analyses
from tunelake.plans.listening import listener_year_review, listening_sessions
from tunelake.sources.tables import Tables

YEAR = 2015


def _artist(tables):
    return analyses.most_played_artist(tables.track_history)


RUNS = {
    "plays_by_month": lambda t, h, by: analyses.plays_by_month(h, by),
    "genre_share_by_month": lambda t, h, by: analyses.genre_share_by_month(h, t.artist, by),
    "genre_plays_by_month": lambda t, h, by: analyses.genre_plays_by_month(h, t.artist, by),
    "genre_artists_pct_by_month": lambda t, h, by: analyses.genre_artists_pct_by_month(h, t.artist, by),
    "genre_hours_by_month": lambda t, h, by: analyses.genre_hours_by_month(h, t.artist, t.track_details, by),
    "genre_duration_pct_by_month": lambda t, h, by: analyses.genre_duration_pct_by_month(h, t.artist, t.track_details, by),
    "monthly_listening_report": lambda t, h, by: analyses.monthly_listening_report(h, t.artist, t.track_details, by),
    "tag_plays_by_month": lambda t, h, by: analyses.tag_plays_by_month(h, t.artist_tags, by),
    "top_track_by_month": lambda t, h, by: analyses.top_track_by_month(h, 2, by),
    "available_years": lambda t, h, by: analyses.available_years(h, by),
    "top_artists_by_plays": lambda t, h, by: analyses.top_artists_by_plays(h, t.artist, YEAR, by),
    "top_artists_by_hours": lambda t, h, by: analyses.top_artists_by_hours(h, t.track_details, YEAR, by),
    "top_artists_every_year": lambda t, h, by: analyses.top_artists_every_year(h, 3, by),
    "artist_listening_summary": lambda t, h, by: analyses.artist_listening_summary(h, t.track_details, by),
    "artist_plays_by_month": lambda t, h, by: analyses.artist_plays_by_month(h, _artist(t), by),
    "artist_hours_by_month": lambda t, h, by: analyses.artist_hours_by_month(h, t.track_details, _artist(t), by),
    "artist_tracks_by_plays": lambda t, h, by: analyses.artist_tracks_by_plays(h, t.track_details, _artist(t), by=by),
    "artist_tracks_by_hours": lambda t, h, by: analyses.artist_tracks_by_hours(h, t.track_details, _artist(t), by=by),
    "artists_played_after": lambda t, h, by: analyses.artists_played_after(h, _artist(t), by),
    "artists_played_before": lambda t, h, by: analyses.artists_played_before(h, _artist(t), by),
    "artist_transitions": lambda t, h, by: analyses.artist_transitions(h, by),
    "latest_play_per_artist": lambda t, h, by: analyses.latest_play_per_artist(h, by),
    "values_heard_by_month": lambda t, h, by: analyses.values_heard_by_month(h, by=by),
    "listening_sessions": lambda t, h, by: listening_sessions(h, by=by),
}


@pytest.mark.parametrize("name", RUNS)
def test_a_listener_has_the_rows_of_their_own_plays(spark, data_root, name):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    # Invented listeners, one of them unnamed: the second one also has a share of the first one's plays.
    one = t.track_history.filter(F.col("time_utc") % 3 > 0)
    two = t.track_history.filter(F.col("time_utc") % 3 < 2)
    shared = one.withColumn("listener", F.lit("one")).unionByName(two.withColumn("listener", F.lit(None).cast("string")))
    together = [tuple(r) for r in RUNS[name](t, shared, ["listener"]).collect()]
    for listener, plays in (("one", one), (None, two)):
        alone = [tuple(r) for r in RUNS[name](t, plays, []).collect()]
        assert alone and sorted((r[1:] for r in together if r[0] == listener), key=repr) == sorted(alone, key=repr)


def test_a_year_in_review(spark):
    rows = [  # made-up plays: listener, time, artist, track
        (1, 1_420_070_400, "A", "x"), (1, 1_420_070_401, "B", "x"), (1, 1_420_070_401, "B", "x"), (1, 1_451_606_400, "A", "y"),
        (1, 1_451_606_401, "C", "y"), (1, 1_451_606_402, "C", None), (2, 1_451_606_400, None, None),
    ]
    plays = spark.createDataFrame(
        [(who, at, None, name, track, None, None, None) for who, at, name, track in rows],
        "listener long, time_utc long, artist_mbid string, artist_name string, track_mbid string, track_name string,"
        " album_mbid string, album_name string",
    )
    tracks = spark.createDataFrame([(1, "x", 1_800_000)], "id long, track_mbid string, duration long").withColumn(
        "created_date", F.current_timestamp()
    )
    found = listener_year_review(plays, tracks).orderBy("listener", "yr").collect()
    assert [tuple(r) for r in found] == [
        (1, 2015, 2, 1.0, 2, 2, "A", 1), (1, 2016, 3, None, 2, 1, "C", 2), (2, 2016, 1, None, 0, 0, None, None),
    ]
