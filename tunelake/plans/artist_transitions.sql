-- Counts of consecutive plays (global chronological order) whose artist names differ.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
seq AS (SELECT artist_name, lead(artist_name) OVER (ORDER BY time_utc ASC NULLS FIRST, artist_mbid ASC NULLS FIRST, artist_name ASC NULLS FIRST, track_mbid ASC NULLS FIRST, track_name ASC NULLS FIRST, album_mbid ASC NULLS FIRST, album_name ASC NULLS FIRST) AS next_artist_name FROM plays)
SELECT artist_name, next_artist_name, CAST(count(*) AS BIGINT) AS plays
FROM seq
WHERE artist_name IS NOT NULL AND next_artist_name IS NOT NULL AND artist_name <> next_artist_name
GROUP BY artist_name, next_artist_name
