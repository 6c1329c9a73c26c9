"""Small hand-built plays with known answers, including odd rows."""

import datetime as dt

import pytest

from tunelake.plans import analyses

HISTORY = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"
TRACKS = "id bigint, track_mbid string, track_name string, artist_name string, duration bigint, listeners bigint, playcount bigint, my_playcount bigint, my_listen_duration bigint, created_date timestamp"
ARTISTS = "id bigint, artist_mbid string, artist_name string, listeners bigint, playcount bigint, placeformed string, yearformed int, yearfrom int, yearto int, image string, created_date timestamp, is_metal boolean"

PLAYS = [
    (1388534399, "a1", "Alpha", "t1", "One", None, None),
    (1388916000, "a1", "Alpha", "t1", "One", None, None),
    (1388916000, "a1", "Alpha", "t1", "One", None, None),  # exact repeat
    (1388916300, "a2", "Beta Band", "t3", "Three", None, None),
    (1388998800, "a1", "Alpha", "t2", "Two", None, None),
    (1388999400, "a1", "Alpha", "t1", "One", None, None),
    (1393632000, None, "Gamma", None, 'Say "Hi"', None, None),
    (1393761600, "a2", "Beta Band", "t4", "Four", None, None),
    (None, "a1", "Alpha", "t2", "Two", None, None),  # now playing
]
T0 = dt.datetime(2020, 1, 1)


@pytest.fixture()
def tables(spark):
    history = spark.createDataFrame(PLAYS, HISTORY)
    tracks = spark.createDataFrame(
        [(1, "t1", "One", "Alpha", 245000, 1, 1, None, None, T0),
         (2, "t2", "Two", "Alpha", 210000, 1, 1, None, None, T0),
         (3, "t3", "Three", "Beta Band", 180000, 1, 1, None, None, T0)],
        TRACKS,
    )
    artists = spark.createDataFrame(
        [(1, "a1", "Alpha", 1, 1, None, None, None, None, "img-a", T0, True),
         (2, "a2", "Beta Band", 1, 1, None, None, None, None, "img-b", T0, False)],
        ARTISTS,
    )
    return history, tracks, artists


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_plays_by_month_fills_gaps(tables):
    history, _, _ = tables
    got = rows(analyses.plays_by_month(history).orderBy("month"))
    assert got == [(dt.date(2013, 12, 1), 1), (dt.date(2014, 1, 1), 4), (dt.date(2014, 2, 1), 0), (dt.date(2014, 3, 1), 2)]


def test_genre_share_and_split(tables):
    history, _, artists = tables
    share = rows(analyses.genre_share_by_month(history, artists).orderBy("month"))
    assert [s for _, s in share] == [100.0, 75.0, None, 0.0]
    split = rows(analyses.genre_plays_by_month(history, artists).orderBy("month"))
    assert [(g, o) for _, g, o in split] == [(1, 0), (3, 1), (0, 0), (0, 1)]
    artists_split = rows(analyses.genre_artists_by_month(history, artists).orderBy("month"))
    assert [(g, o) for _, g, o in artists_split] == [(1, 0), (1, 1), (0, 0), (0, 1)]


def test_genre_hours_in_ms(tables):
    history, tracks, artists = tables
    got = rows(analyses.genre_hours_by_month(history, artists, tracks).orderBy("month"))
    ms = [(None if g is None else round(g * 3_600_000), None if o is None else round(o * 3_600_000)) for _, g, o in got]
    assert ms == [(245000, None), (700000, 180000), (None, None), (None, None)]


def test_track_lengths_and_legacy_format(tables):
    history, tracks, _ = tables
    assert rows(analyses.artist_tracks_by_plays(history, tracks, "alpha")) == [("One", 3, "4:05"), ("Two", 1, "3:30")]
    legacy = rows(analyses.artist_tracks_by_plays(history, tracks, "Alpha", legacy=True))
    assert legacy == [("One", 3, "4:05"), ("Two", 1, "3:00")]


def test_neighbours_by_real_chronology(tables):
    history, _, _ = tables
    assert sorted(rows(analyses.artists_played_after(history, "Alpha"))) == [("Beta Band", 1), ("Gamma", 1)]
    assert sorted(rows(analyses.artists_played_before(history, "Alpha"))) == [("Beta Band", 1)]


def test_neighbours_cross_bucket_edges(spark):
    # Plays hours and days apart, in shuffled input order, still pair with their true neighbours.
    plays = [(1000 + 7200 * i, None, f"A{i % 3}", None, "x", None, None) for i in range(30)]
    df = spark.createDataFrame(list(reversed(plays)), HISTORY)
    pairs = sorted(rows(analyses.artist_transitions(df)))
    want = {}
    for i in range(29):
        key = (f"A{i % 3}", f"A{(i + 1) % 3}")
        want[key] = want.get(key, 0) + 1
    assert pairs == sorted((a, b, n) for (a, b), n in want.items())


def test_years_and_top_artists(tables):
    history, _, artists = tables
    assert rows(analyses.available_years(history)) == [(2014,), (2013,)]
    assert rows(analyses.top_artists_by_plays(history, artists, 2013)) == [("Alpha", "img-a", 1)]
    got = rows(analyses.top_artists_by_plays(history, artists, 2014))
    assert got == [("Alpha", "img-a", 3), ("Beta Band", "img-b", 2), ("Gamma", None, 1)]


def test_search_wildcards(spark):
    df = spark.createDataFrame(
        [(1, None, "The 100% Band", None, None, None, None), (2, None, "the_x", None, None, None, None),
         (3, None, "", None, None, None, None), (4, None, None, None, None, None, None)],
        HISTORY,
    )
    assert [r.time_utc for r in analyses.search_plays(df, "artist_name", "*").collect()] == [1, 2]
    assert [r.time_utc for r in analyses.search_plays(df, "artist_name", "THE 100%*").collect()] == [1]
    assert [r.time_utc for r in analyses.search_plays(df, "artist_name", "the_*").collect()] == [2]
