-- Reference result of weekday_hour_volume_profile in DuckDB, over the source tables registered as views.
SELECT day_of_week, hour, count(*) AS readings, avg(traffic_volume) AS avg_volume, avg(traffic_speed) AS avg_speed
FROM enriched GROUP BY day_of_week, hour
