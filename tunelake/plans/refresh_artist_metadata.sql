-- Unresearched artists with the values of their latest usable lookup under the same request keys.
WITH pairs AS (
  SELECT DISTINCT nullif(h.artist_mbid, '') AS artist_mbid, h.artist_name FROM track_history h
  WHERE NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_mbid = nullif(h.artist_mbid, ''))
    AND NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_name = h.artist_name)
),
l AS (
  SELECT landing_id, fetched_at, payload,
         nullif(CASE WHEN json_type(payload, '$.request.artist_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_mbid') END, '') AS req_mbid,
         CASE WHEN json_type(payload, '$.request.artist_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_name') END AS req_name
  FROM api_landing
  WHERE method = 'artist_info' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY req_mbid, req_name ORDER BY fetched_at DESC, landing_id DESC) AS rn FROM l)
  WHERE rn = 1
)
SELECT coalesce(latest.req_mbid, nullif(CASE WHEN json_type(payload, '$.response.mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.response.mbid') END, '')) AS artist_mbid,
       pairs.artist_name,
       CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.stats.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.stats.listeners') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.stats.listeners') = 'VARCHAR' THEN json_extract_string(payload, '$.response.stats.listeners') END AS BIGINT) END AS listeners,
       CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.stats.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.stats.playcount') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.stats.playcount') = 'VARCHAR' THEN json_extract_string(payload, '$.response.stats.playcount') END AS BIGINT) END AS playcount,
       CASE WHEN json_type(payload, '$.response.bio.placeformed') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.placeformed') END AS placeformed,
       CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.bio.yearformed') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.yearformed') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.bio.yearformed') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.yearformed') END AS INTEGER) END AS yearformed,
       CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.bio.formationlist.yearfrom') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.formationlist.yearfrom') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.bio.formationlist.yearfrom') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.formationlist.yearfrom') END AS INTEGER) END AS yearfrom,
       CASE WHEN regexp_full_match(CASE WHEN json_type(payload, '$.response.bio.formationlist.yearto') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.formationlist.yearto') END, '-?[0-9]+') THEN TRY_CAST(CASE WHEN json_type(payload, '$.response.bio.formationlist.yearto') = 'VARCHAR' THEN json_extract_string(payload, '$.response.bio.formationlist.yearto') END AS INTEGER) END AS yearto,
       (SELECT CASE WHEN json_type(e, '$.content') = 'VARCHAR' THEN json_extract_string(e, '$.content') END FROM (
    SELECT e, k FROM (
      SELECT json_extract(payload, '$.response.image[' || k || ']') AS e, k
      FROM (SELECT unnest(range(CAST(json_array_length(payload, '$.response.image') AS BIGINT))) AS k)
      WHERE json_type(payload, '$.response.image') = 'ARRAY'
      UNION ALL SELECT json_extract(payload, '$.response.image'), 0
      WHERE json_type(payload, '$.response.image') NOT IN ('ARRAY', 'NULL'))
    WHERE CASE WHEN json_type(e, '$.size') = 'VARCHAR' THEN json_extract_string(e, '$.size') END = 'large' ORDER BY k LIMIT 1)) AS image,
       false AS is_metal,
       CAST((coalesce((SELECT count(*) FROM (SELECT unnest(range(CAST(json_array_length(payload, '$.response.tags.tag') AS BIGINT))) AS k) WHERE json_type(payload, '$.response.tags.tag') = 'ARRAY' AND json_type(payload, '$.response.tags.tag[' || k || '].name') = 'VARCHAR'), 0) + CASE WHEN json_type(payload, '$.response.tags.tag') NOT IN ('ARRAY', 'NULL') AND json_type(payload, '$.response.tags.tag.name') = 'VARCHAR' THEN 1 ELSE 0 END) AS INTEGER) AS n_tags,
       CAST((coalesce((SELECT count(*) FROM (SELECT unnest(range(CAST(json_array_length(payload, '$.response.similar.artist') AS BIGINT))) AS k) WHERE json_type(payload, '$.response.similar.artist') = 'ARRAY' AND json_type(payload, '$.response.similar.artist[' || k || '].name') = 'VARCHAR'), 0) + CASE WHEN json_type(payload, '$.response.similar.artist') NOT IN ('ARRAY', 'NULL') AND json_type(payload, '$.response.similar.artist.name') = 'VARCHAR' THEN 1 ELSE 0 END) AS INTEGER) AS n_similar
FROM pairs JOIN latest ON pairs.artist_mbid IS NOT DISTINCT FROM latest.req_mbid AND pairs.artist_name IS NOT DISTINCT FROM latest.req_name
