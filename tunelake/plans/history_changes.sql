-- Plays of each month before and after all plays from 1372469860 on are dropped and the landed pages loaded again.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'recent_tracks' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
items AS (
  SELECT json_extract(payload, '$.response[' || i || ']') AS item FROM (
    SELECT payload, unnest(range(CAST(json_array_length(payload, '$.response') AS BIGINT))) AS i
    FROM l WHERE json_type(payload, '$.response') = 'ARRAY')
  UNION ALL
  SELECT json_extract(payload, '$.response') FROM l WHERE json_type(payload, '$.response') NOT IN ('ARRAY', 'NULL')
),
landed AS (
  SELECT DISTINCT * FROM (
    SELECT CASE WHEN regexp_full_match(CASE WHEN json_type(item, '$.date.uts') = 'VARCHAR' THEN json_extract_string(item, '$.date.uts') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(item, '$.date.uts') = 'VARCHAR' THEN json_extract_string(item, '$.date.uts') END AS BIGINT) END AS time_utc,
           nullif(CASE WHEN json_type(item, '$.artist.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.artist.mbid') END, '') AS artist_mbid,
           CASE WHEN json_type(item, '$.artist.content') = 'VARCHAR' THEN json_extract_string(item, '$.artist.content') END AS artist_name,
           nullif(CASE WHEN json_type(item, '$.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.mbid') END, '') AS track_mbid,
           CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN json_extract_string(item, '$.name') END AS track_name,
           nullif(CASE WHEN json_type(item, '$.album.mbid') = 'VARCHAR' THEN json_extract_string(item, '$.album.mbid') END, '') AS album_mbid,
           CASE WHEN json_type(item, '$.album.content') = 'VARCHAR' THEN json_extract_string(item, '$.album.content') END AS album_name
    FROM items WHERE json_type(item) = 'OBJECT')
  WHERE time_utc IS NOT NULL
),
before AS (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL),
remaining AS (SELECT * FROM before WHERE time_utc < 1372469860),
reloaded AS (
  SELECT * FROM landed x
  WHERE x.time_utc >= (SELECT coalesce(max(time_utc), 0) FROM remaining) AND NOT EXISTS (
    SELECT 1 FROM remaining h
    WHERE h.time_utc = x.time_utc AND h.artist_name IS NOT DISTINCT FROM x.artist_name
      AND h.track_mbid IS NOT DISTINCT FROM x.track_mbid AND h.track_name IS NOT DISTINCT FROM x.track_name
      AND h.album_mbid IS NOT DISTINCT FROM x.album_mbid AND h.album_name IS NOT DISTINCT FROM x.album_name)
),
after AS (SELECT * FROM remaining UNION SELECT * FROM reloaded),
marked AS (
  SELECT time_utc, 1 AS b, 0 AS r, 0 AS a, 0 AS n FROM before
  UNION ALL SELECT time_utc, 0, 1, 0, 0 FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
  UNION ALL SELECT time_utc, 0, 0, 1, 0 FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
  UNION ALL SELECT time_utc, 0, 0, 0, 1 FROM after
)
SELECT CAST(date_trunc('month', make_timestamp(time_utc * 1000000)) AS DATE) AS month,
       CAST(sum(b) AS BIGINT) AS plays_before, CAST(sum(r) AS BIGINT) AS removed,
       CAST(sum(a) AS BIGINT) AS added, CAST(sum(n) AS BIGINT) AS plays_after
FROM marked GROUP BY ALL
