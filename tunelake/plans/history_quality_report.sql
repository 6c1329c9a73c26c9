-- Data-quality counts of the play table, one row per metric.
WITH d AS (SELECT DISTINCT * FROM track_history),
ua AS (
  SELECT DISTINCT nullif(h.artist_mbid, '') AS artist_mbid, h.artist_name FROM track_history h
  WHERE NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_mbid = nullif(h.artist_mbid, ''))
    AND NOT EXISTS (SELECT 1 FROM artist a WHERE a.artist_name = h.artist_name)
),
ut AS (
  SELECT DISTINCT h.track_mbid, h.artist_name, h.track_name FROM track_history h
  WHERE h.track_mbid IS NOT NULL AND h.track_mbid <> ''
    AND NOT EXISTS (SELECT 1 FROM track_details t WHERE t.track_mbid = h.track_mbid)
)
SELECT 'rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM track_history
UNION ALL SELECT 'distinct_rows', CAST(count(*) AS BIGINT) FROM d
UNION ALL SELECT 'repeated_rows', CAST((SELECT count(*) FROM track_history) - (SELECT count(*) FROM d) AS BIGINT)
UNION ALL SELECT 'untimed_rows', CAST(count(*) AS BIGINT) FROM track_history WHERE time_utc IS NULL
UNION ALL SELECT 'missing_artist_id', CAST(count(*) AS BIGINT) FROM track_history WHERE artist_mbid IS NULL OR artist_mbid = ''
UNION ALL SELECT 'missing_track_id', CAST(count(*) AS BIGINT) FROM track_history WHERE track_mbid IS NULL OR track_mbid = ''
UNION ALL SELECT 'unresearched_artists', CAST(count(*) AS BIGINT) FROM ua
UNION ALL SELECT 'unresearched_tracks', CAST(count(*) AS BIGINT) FROM ut
UNION ALL SELECT 'tied_times', CAST(count(*) - count(DISTINCT time_utc) AS BIGINT) FROM d WHERE time_utc IS NOT NULL
