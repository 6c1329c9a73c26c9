"""Totals that follow a changed history, plays restored from logs, and the curated genre flags: runs repeat safely."""

import datetime as dt

from tunelake.plans.changes import apply_changes, changed_plays, count_history, month_totals
from tunelake.plans.curation import apply_genre_curation
from tunelake.session import job_folder
from tunelake.sources.tables import Tables, read_table

PLAYS = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"


def play(time, name, track="T", album=None):
    return (time, None, name, None, track, None, album)


def test_totals_follow_a_change_once(spark):
    january, march = 1388916000, 1394000000
    old = spark.createDataFrame([play(january, "A"), play(january, "A"), play(january, "B"), play(None, "A"), play(march, "A")], PLAYS)
    new = spark.createDataFrame([play(january, "A"), play(january, "C"), play(january, "D"), play(march, "A")], PLAYS)
    ledger = job_folder(spark, "test_totals")
    count_history(ledger, old)
    for _ in range(2):
        apply_changes(ledger, changed_plays(old, new), "v2")
    got = sorted(tuple(r) for r in month_totals(spark, ledger, "v2").collect())
    assert got == [(dt.date(2014, 1, 1), 2, 1, 2, 3), (dt.date(2014, 3, 1), 1, 0, 0, 1)]
    entries = spark.read.parquet(ledger).filter("change = 'v2'").collect()
    assert [r.month for r in entries] == [dt.date(2014, 1, 1)]


def full_line(time, name, track="T"):
    return ("history", f'2014-01-05 10:00:00 time_utc={time} artist_mbid= artist_name="{name}" track_mbid= track_name="{track}" album_mbid= album_name="" duration=5')


def short_line(time, name, track="T"):
    return ("enriched", f'{time} artist_name="{name}" album_name="" tags="" duration= listeners= track_name="{track}" is_metal=')


def test_curation_is_stable(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    first, second = job_folder(spark, "curated"), job_folder(spark, "curated")
    shares = apply_genre_curation(spark, tables, first).collect()
    stored = read_table(spark, first, "artist")

    class Curated(Tables):
        artist = property(lambda self: stored)

    again = apply_genre_curation(spark, Curated(spark, tables.root), second).collect()
    assert {r.month: r.share_after for r in shares} == {r.month: r.share_before for r in again} == {r.month: r.share_after for r in again}
    assert sorted(map(str, stored.collect())) == sorted(map(str, read_table(spark, second, "artist").collect()))
    for folder in (first, second):
        tags = spark.read.parquet(f"{folder}/genre_tags.parquet")
        assert tags.count() == tags.distinct().count() > 0
