-- Each month's genre share of plays under the stored artist flags and under those that the curated tag lists give.
WITH t AS (SELECT * FROM artist_tags WHERE tag IS NOT NULL),
active AS (
  SELECT tag FROM t WHERE translate(tag, 'METAL', 'metal') LIKE '%metal%'
  UNION SELECT tag FROM manual_tags
  UNION SELECT a.tag FROM t a JOIN t b
    ON ((a.artist_mbid <> '' AND a.artist_mbid = b.artist_mbid) OR a.artist_name = b.artist_name)
   AND a.tag <> b.tag AND translate(b.tag, 'METAL', 'metal') LIKE '%metal%'
  WHERE a.tag NOT IN (SELECT tag FROM tag_overrides)
),
hit AS (SELECT * FROM t WHERE tag IN (SELECT tag FROM active)),
na AS (
  SELECT artist_mbid, is_metal,
    artist_mbid IN (SELECT artist_mbid FROM hit WHERE artist_mbid <> '')
      OR coalesce(artist_name IN (SELECT artist_name FROM hit WHERE artist_name IS NOT NULL), false) AS flagged
  FROM artist WHERE artist_mbid <> ''
  QUALIFY row_number() OVER (PARTITION BY artist_mbid ORDER BY created_date DESC, id DESC) = 1
),
p AS (
  SELECT CAST(date_trunc('month', make_timestamp(h.time_utc * 1000000)) AS DATE) AS month, na.is_metal, na.flagged
  FROM (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL) h LEFT JOIN na ON h.artist_mbid = na.artist_mbid
),
span AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM p)
SELECT span.month, 100.0::DOUBLE * count(*) FILTER (WHERE is_metal) / nullif(count(p.month), 0) AS share_before,
       100.0::DOUBLE * count(*) FILTER (WHERE flagged) / nullif(count(p.month), 0) AS share_after
FROM span LEFT JOIN p ON p.month = span.month GROUP BY span.month
