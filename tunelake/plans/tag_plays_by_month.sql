-- Distinct timed plays per (month, tag) of their artist id's distinct tags.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
t AS (SELECT DISTINCT artist_mbid, tag FROM artist_tags WHERE artist_mbid IS NOT NULL AND artist_mbid <> '' AND tag IS NOT NULL)
SELECT CAST(date_trunc('month', make_timestamp(plays.time_utc * 1000000)) AS DATE) AS month, t.tag,
       CAST(count(*) AS BIGINT) AS plays
FROM plays JOIN t ON plays.artist_mbid = t.artist_mbid
GROUP BY 1, 2
