-- The latest year's artist names by listening hours.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
yparam AS (SELECT year(make_timestamp(max(time_utc) * 1000000)) AS yr FROM track_history WHERE time_utc IS NOT NULL),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
)
SELECT plays.artist_name, CAST(sum(nt.duration) AS BIGINT) / 3600000.0::DOUBLE AS hours
FROM plays CROSS JOIN yparam LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
WHERE year(make_timestamp(plays.time_utc * 1000000)) = yparam.yr AND plays.artist_name IS NOT NULL
GROUP BY plays.artist_name
ORDER BY hours DESC NULLS LAST, artist_name
