-- Each detailed track id's distinct timed play count and listening time.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
)
SELECT nt.track_mbid, nt.duration,
       CAST((SELECT count(*) FROM plays WHERE plays.track_mbid = nt.track_mbid) AS BIGINT) AS my_playcount,
       (SELECT count(*) FROM plays WHERE plays.track_mbid = nt.track_mbid) * nt.duration AS my_listen_duration
FROM nt
