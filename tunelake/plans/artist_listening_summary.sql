-- One row per artist name: plays, hours, distinct track names, first and last play, active months.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
nt AS (
  SELECT track_mbid, duration FROM (
    SELECT track_mbid, duration,
           row_number() OVER (PARTITION BY track_mbid ORDER BY created_date DESC, id DESC) AS rn
    FROM track_details WHERE track_mbid IS NOT NULL AND track_mbid <> '') WHERE rn = 1
)
SELECT plays.artist_name,
       CAST(count(*) AS BIGINT) AS plays,
       CAST(sum(nt.duration) AS BIGINT) / 3600000.0::DOUBLE AS hours,
       CAST(count(DISTINCT plays.track_name) AS BIGINT) AS tracks,
       make_timestamp(min(plays.time_utc) * 1000000) AS first_play,
       make_timestamp(max(plays.time_utc) * 1000000) AS last_play,
       CAST(count(DISTINCT date_trunc('month', make_timestamp(plays.time_utc * 1000000))) AS BIGINT) AS months
FROM plays LEFT JOIN nt ON plays.track_mbid = nt.track_mbid
WHERE plays.artist_name IS NOT NULL
GROUP BY plays.artist_name
