-- Reference result of volume_by_weather in DuckDB, over the source tables registered as views.
SELECT weather_condition, sum(traffic_volume) AS total_volume FROM enriched GROUP BY weather_condition ORDER BY total_volume DESC, weather_condition
