-- Reference result of sensor_daily_summary in DuckDB, over the source tables registered as views.
SELECT sensor_id, CAST(timestamp AS DATE) AS reading_date, count(*) AS readings,
       sum(traffic_volume) AS total_volume, min(traffic_speed) AS min_speed
FROM (SELECT DISTINCT ON (row_id) * FROM typed)
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY sensor_id, CAST(timestamp AS DATE)
