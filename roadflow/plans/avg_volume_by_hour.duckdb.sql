-- Reference result of avg_volume_by_hour in DuckDB, over the source tables registered as views.
SELECT hour, count(*) AS readings, avg(traffic_volume) AS avg_volume FROM enriched GROUP BY hour
