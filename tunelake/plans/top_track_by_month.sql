-- Each month's most played (track, artist) name pair with its share of the month's named plays.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
c AS (
  SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month, track_name, artist_name, count(*) AS plays
  FROM plays WHERE track_name IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2, 3
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY plays DESC, track_name, artist_name) AS rank,
         sum(plays) OVER (PARTITION BY month) AS total
  FROM c
)
SELECT month, CAST(rank AS INTEGER) AS rank, track_name, artist_name, CAST(plays AS BIGINT) AS plays,
       100.0::DOUBLE * plays / total AS pct
FROM r WHERE rank <= 1 ORDER BY month, rank
