-- One artist row per usable artist lookup, keyed by the requested artist.
WITH l AS (
  SELECT landing_id, payload FROM api_landing
  WHERE method = 'artist_info' AND json_valid(payload) AND json_type(payload, '$.response.error') IS NULL
)
SELECT landing_id,
       coalesce(nullif(CASE WHEN json_type(payload, '$.request.artist_mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_mbid') END, ''), nullif(CASE WHEN json_type(payload, '$.response.mbid') = 'VARCHAR' THEN json_extract_string(payload, '$.response.mbid') END, '')) AS artist_mbid,
       CASE WHEN json_type(payload, '$.request.artist_name') = 'VARCHAR' THEN json_extract_string(payload, '$.request.artist_name') END AS artist_name,
       CASE WHEN json_type(payload, '$.response.name') = 'VARCHAR' THEN json_extract_string(payload, '$.response.name') END AS response_name,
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
    WHERE CASE WHEN json_type(e, '$.size') = 'VARCHAR' THEN json_extract_string(e, '$.size') END = 'large' ORDER BY k LIMIT 1)) AS image
FROM l
