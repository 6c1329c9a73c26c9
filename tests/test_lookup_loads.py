"""Stored similar tags and top tracks, monthly values and totals, on small made-up tables."""

import datetime as dt
import json

from tunelake import schemas
from tunelake.operators.series import fill_months
from tunelake.plans.analyses import plays_with_month_totals, track_play_totals, values_heard_by_month, with_play_totals
from tunelake.plans.learning import artist_terms, fit_genre_model
from tunelake.plans.lookups import latest_top_tracks, load_similar_tags


def _landing(spark, method, rows):
    data = [
        (i, method, dt.datetime(2020, 1, day), json.dumps({"request": request, "response": response}))
        for i, (day, request, response) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(data, schemas.API_LANDING)


def test_similar_tags_are_stored_once(spark, tmp_path):
    landing = _landing(spark, "similar_tags", [
        (1, {"tag": "a"}, ["b", "c", "b", {}]), (2, {"tag": "a"}, "a"), (3, {"tag": 5}, ["x"]), (3, {"tag": "q"}, {"error": 6}),
    ])
    stored = spark.createDataFrame([(7, "a", "c", None), (8, "b", "a", None)], schemas.XREF_SIMILAR_TAGS)
    out = str(tmp_path / "edges")
    assert sorted(map(tuple, load_similar_tags(spark, landing, stored, out).collect())) == [("a", "a"), ("a", "b")]
    assert load_similar_tags(spark, landing, stored, out).count() == 0
    ids = [r.id for r in spark.read.parquet(out).collect()]
    assert len(ids) == len(set(ids)) == 2 and min(ids) > 8


def test_newest_top_track_lookup_wins(spark):
    one, two, three = ({"artist_mbid": "", "artist_name": n} for n in ("one", "two", "three"))
    track = lambda rank: {"rank": str(rank), "playcount": "9"}
    landing = _landing(spark, "top_tracks", [(5, one, [track(1), track(2)]), (5, two, []), (3, three, track(1)), (5, one, {"error": 1})])
    day = lambda n: dt.datetime(2020, 1, n)
    stored = spark.createDataFrame(
        [(1, None, "one", 8, 1, day(4)), (2, "", "two", 8, 1, day(4)), (3, None, "three", 8, 1, day(3)), (4, None, "four", 8, 1, day(1))],
        schemas.ARTIST_TOP_TRACKS,
    )
    table = latest_top_tracks(landing, stored)
    rows = sorted((r.artist_name, r["rank"], r.created_date) for r in table.collect())
    assert rows == [("four", 8, day(1)), ("one", 1, day(5)), ("one", 2, day(5)), ("three", 8, day(3))]
    again = latest_top_tracks(landing, spark.createDataFrame(table.collect(), schemas.ARTIST_TOP_TRACKS))
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))


def _plays(spark, rows):
    data = [(t, mbid, name, "t", "n", None, "") for t, mbid, name in rows]
    return spark.createDataFrame(data, schemas.TRACK_HISTORY)


JAN, MAR = 1577836800, 1583020800


def test_monthly_values_and_totals(spark):
    plays = _plays(spark, [(JAN, "a", "A"), (JAN + 1, "b", "B"), (JAN + 1, "b", "B"), (JAN + 2, "a", "A"), (MAR, None, ""), (None, "x", "X")])
    heard = [(r.month.month, r.heard) for r in values_heard_by_month(plays).orderBy("month").collect()]
    assert heard == [(1, ["A", "B"]), (2, []), (3, [])]
    artist = spark.createDataFrame([(1, "a", "A", *[None] * 8, True)], schemas.ARTIST)
    totals = {r.time_utc: (r.month_plays, r.flag_plays) for r in plays_with_month_totals(plays, artist).collect()}
    assert totals == {JAN: (3, 2), JAN + 1: (3, None), JAN + 2: (3, 2), MAR: (1, None)}


def test_a_series_is_filled_in_one_pass(spark):
    series = spark.createDataFrame([(dt.date(2020, 1, 1), 4), (dt.date(2020, 4, 1), 5)], "month date, n long")
    filled = fill_months(series, {"n": 0}).orderBy("month")
    assert [r.n for r in filled.collect()] == [4, 0, 0, 5]
    assert fill_months(series.limit(1)).count() == 1
    assert fill_months(series.limit(0)).count() == 0


def test_track_details_keep_their_other_columns(spark):
    row = (1, "t", "n", "A", 10, 1, 2, 99, None, dt.datetime(2020, 1, 1))
    details = spark.createDataFrame([row], schemas.TRACK_DETAILS)
    plays = _plays(spark, [(1, "a", "A"), (2, "a", "A")])
    found = with_play_totals(details, track_play_totals(plays, details)).first()
    assert tuple(found) == (*row[:7], 2, 20, row[-1])


def test_a_tag_of_one_artist_is_a_feature(spark, data_root):
    artist = spark.createDataFrame([(i, f"m{i}", f"n{i}", i % 2 == 0) for i in range(6)], "id long, artist_mbid string, artist_name string, is_metal boolean")
    tags = spark.createDataFrame([(f"m{i}", f"n{i}", f"only {i}") for i in range(6)], "artist_mbid string, artist_name string, tag string")
    features = fit_genre_model(artist, tags).transform(artist_terms(artist, tags)).select("terms", "features").collect()
    assert all(len(r.features.indices) == len(r.terms) for r in features)
