-- The hundred newest timed plays, repeats kept.
SELECT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name
FROM track_history WHERE time_utc IS NOT NULL
ORDER BY time_utc DESC NULLS LAST, artist_mbid DESC NULLS LAST, artist_name DESC NULLS LAST, track_mbid DESC NULLS LAST, track_name DESC NULLS LAST, album_mbid DESC NULLS LAST, album_name DESC NULLS LAST
LIMIT 100
