-- Rows before the first second of the newest month with plays, and rows without a time.
WITH c AS (SELECT epoch(date_trunc('month', make_timestamp(max(time_utc) * 1000000))) AS cutoff FROM track_history)
SELECT time_utc, artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name
FROM track_history, c WHERE time_utc < c.cutoff OR time_utc IS NULL
