-- Every play row with empty ids as NULL, its UTC event time and month.
SELECT time_utc, nullif(artist_mbid, '') AS artist_mbid, artist_name, nullif(track_mbid, '') AS track_mbid, track_name,
       nullif(album_mbid, '') AS album_mbid, album_name,
       make_timestamp(time_utc * 1000000) AS ts,
       CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month
FROM track_history
