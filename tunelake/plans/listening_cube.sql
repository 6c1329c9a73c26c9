-- Different plays for every combination of year, month, artist and tag, and all subtotals.
WITH p AS (
  SELECT row_number() OVER () AS play, year(make_timestamp(time_utc * 1000000)) AS yr,
         month(make_timestamp(time_utc * 1000000)) AS mon, artist_name, artist_mbid
  FROM (SELECT DISTINCT * FROM track_history WHERE time_utc IS NOT NULL)
),
t AS (SELECT DISTINCT artist_mbid, tag FROM artist_tags WHERE artist_mbid <> '' AND tag IS NOT NULL),
x AS (SELECT p.*, t.tag FROM p LEFT JOIN t ON p.artist_mbid = t.artist_mbid)
SELECT concat_ws(',', CASE WHEN grouping(yr) = 0 THEN 'yr' END, CASE WHEN grouping(mon) = 0 THEN 'mon' END,
                 CASE WHEN grouping(artist_name) = 0 THEN 'artist_name' END, CASE WHEN grouping(tag) = 0 THEN 'tag' END) AS dims,
       CAST(yr AS INTEGER) AS yr, CAST(mon AS INTEGER) AS mon, artist_name, tag, count(DISTINCT play) AS plays
FROM x GROUP BY CUBE (yr, mon, artist_name, tag)
