"""Jobs on an empty play table return empty results (or the defined zero), never errors."""

from tunelake.operators.sequence import with_neighbours
from tunelake.plans import analyses
from tunelake.plans.history import high_watermark, history_quality_report

HISTORY = "time_utc bigint, artist_mbid string, artist_name string, track_mbid string, track_name string, album_mbid string, album_name string"
TRACKS = "id bigint, track_mbid string, track_name string, artist_name string, duration bigint, listeners bigint, playcount bigint, my_playcount bigint, my_listen_duration bigint, created_date timestamp"
ARTISTS = "id bigint, artist_mbid string, artist_name string, listeners bigint, playcount bigint, placeformed string, yearformed int, yearfrom int, yearto int, image string, created_date timestamp, is_metal boolean"


def test_empty_history(spark):
    history = spark.createDataFrame([], HISTORY)
    untimed = spark.createDataFrame([(None, "a", "A", None, None, None, None)], HISTORY)
    tracks = spark.createDataFrame([], TRACKS)
    artists = spark.createDataFrame([], ARTISTS)
    for h in (history, untimed):
        assert analyses.plays_by_month(h).count() == 0
        assert analyses.genre_hours_by_month(h, artists, tracks).count() == 0
        assert analyses.genre_share_by_month(h, artists).count() == 0
        assert analyses.artists_played_after(h, "A").count() == 0
        assert analyses.top_track_by_month(h).count() == 0
        assert analyses.approx_top_artists(h).count() == 0
        assert with_neighbours(h, dedupe=True).count() == 0
        assert high_watermark(h).collect()[0].watermark == 0
    report = dict(history_quality_report(untimed, artists, tracks).collect())
    assert report["rows"] == 1 and report["untimed_rows"] == 1 and report["tied_times"] == 0
