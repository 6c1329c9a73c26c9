WITH played AS (
    SELECT artist_name, count(*) AS plays
    FROM (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL)
    WHERE artist_name IS NOT NULL
    GROUP BY artist_name
), reasons AS (
    SELECT s.similar_artist_name AS name, p.artist_name AS reason, p.plays,
           row_number() OVER (PARTITION BY s.similar_artist_name ORDER BY p.plays DESC, p.artist_name) AS place
    FROM (SELECT DISTINCT artist_name, similar_artist_name FROM similar_artists) s
    JOIN played p ON p.artist_name = s.artist_name
    WHERE s.similar_artist_name NOT IN (SELECT artist_name FROM played)
)
SELECT name AS artist_name, sum(plays)::bigint AS score, count(*) AS similar_to,
       max(CASE WHEN place = 1 THEN reason END) AS because_of
FROM reasons
GROUP BY name
ORDER BY score DESC, name
