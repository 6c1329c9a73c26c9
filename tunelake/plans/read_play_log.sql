-- Typed fields of both log line forms; lines failing their source's form are flagged with NULL fields.
WITH l AS (
  SELECT source, value,
         source = 'history' AND regexp_full_match(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$') AS h,
         source = 'enriched' AND regexp_full_match(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$') AS e
  FROM play_log
),
f AS (
  SELECT source, value, NOT (coalesce(h, false) OR coalesce(e, false)) AS malformed,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 2), '')
              WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 1), '') END AS t_utc,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 3), '') END AS artist_mbid,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 4), '')
              WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 2), '') END AS artist_name,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 5), '') END AS track_mbid,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 6), '')
              WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 7), '') END AS track_name,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 7), '') END AS album_mbid,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 8), '')
              WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 3), '') END AS album_name,
         CASE WHEN h THEN nullif(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) time_utc=(\d+) artist_mbid=(\S*) artist_name="(.*?)" track_mbid=(\S*) track_name="(.*?)" album_mbid=(\S*) album_name="(.*?)" duration=(\S*)$', 9), '')
              WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 5), '') END AS dur,
         CASE WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 4), '') END AS tag_text,
         CASE WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 6), '') END AS lis,
         CASE WHEN e THEN nullif(regexp_extract(value, '^(\d+) artist_name="(.*?)" album_name="(.*?)" tags="(.*?)" duration=(\S*) listeners=(\S*) track_name="(.*?)" is_metal=(\S*)$', 8), '') END AS metal
  FROM l
)
SELECT source, value, malformed,
       CASE WHEN regexp_full_match(t_utc, '-?[0-9]+') THEN TRY_CAST(t_utc AS BIGINT) END AS time_utc,
       CASE WHEN regexp_full_match(t_utc, '-?[0-9]+') THEN make_timestamp(TRY_CAST(t_utc AS BIGINT) * 1000000) END AS ts,
       artist_mbid, artist_name, track_mbid, track_name, album_mbid, album_name,
       CASE WHEN regexp_full_match(dur, '-?[0-9]+') THEN TRY_CAST(dur AS BIGINT) END AS duration,
       string_split(tag_text, ',') AS tags,
       CASE WHEN regexp_full_match(lis, '-?[0-9]+') THEN TRY_CAST(lis AS BIGINT) END AS listeners,
       CASE metal WHEN 'true' THEN true WHEN 'false' THEN false END AS is_metal
FROM f
