-- The ten most played artist names of every UTC year.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
c AS (
  SELECT CAST(year(make_timestamp(time_utc * 1000000)) AS INTEGER) AS yr, artist_name, count(*) AS plays
  FROM plays WHERE artist_name IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY yr ORDER BY plays DESC, artist_name) AS rank FROM c)
SELECT yr, CAST(rank AS INTEGER) AS rank, artist_name, CAST(plays AS BIGINT) AS plays
FROM r WHERE rank <= 10 ORDER BY yr, rank
