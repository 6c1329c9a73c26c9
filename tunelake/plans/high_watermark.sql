-- The newest stored play time, 0 when there is none.
SELECT CAST(coalesce(max(time_utc), 0) AS BIGINT) AS watermark FROM track_history
