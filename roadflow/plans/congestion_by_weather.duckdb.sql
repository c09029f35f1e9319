-- Reference result of congestion_by_weather in DuckDB, over the source tables registered as views.
SELECT weather_condition,
    count(*) FILTER (WHERE congestion_level = 'Low') AS low_count,
    count(*) FILTER (WHERE congestion_level = 'Medium') AS medium_count,
    count(*) FILTER (WHERE congestion_level = 'High') AS high_count
FROM enriched GROUP BY weather_condition
