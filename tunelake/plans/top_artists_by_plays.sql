-- The latest year's artist names by distinct plays, with the image of the newest artist row of that name.
WITH plays AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
yparam AS (SELECT year(make_timestamp(max(time_utc) * 1000000)) AS yr FROM track_history WHERE time_utc IS NOT NULL),
img AS (
  SELECT artist_name, image FROM (
    SELECT artist_name, image, row_number() OVER (PARTITION BY artist_name ORDER BY created_date DESC, id DESC) AS rn
    FROM artist WHERE artist_name IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT artist_name, count(*) AS plays FROM plays, yparam
  WHERE year(make_timestamp(time_utc * 1000000)) = yparam.yr AND artist_name IS NOT NULL
  GROUP BY artist_name
)
SELECT c.artist_name, img.image AS url, CAST(c.plays AS BIGINT) AS plays
FROM c LEFT JOIN img ON img.artist_name = c.artist_name
ORDER BY plays DESC, artist_name
