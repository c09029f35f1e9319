-- Reference result of sensor_reading_gaps in DuckDB, over the source tables registered as views.
WITH hours AS (
    SELECT DISTINCT sensor_id, date_trunc('hour', timestamp) AS h
    FROM typed WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
), ordered AS (
    SELECT sensor_id, h, lag(h) OVER (PARTITION BY sensor_id ORDER BY h) AS prev FROM hours
)
SELECT sensor_id,
       prev + INTERVAL 1 HOUR AS gap_start,
       h - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, h) - 1 AS BIGINT) AS missing_hours
FROM ordered
WHERE date_diff('hour', prev, h) > 1
