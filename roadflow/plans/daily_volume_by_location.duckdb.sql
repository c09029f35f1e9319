-- Reference result of daily_volume_by_location in DuckDB, over the source tables registered as views.
SELECT CAST(timestamp AS DATE) AS reading_date, number_of_lanes, population_density,
       count(*) AS readings, sum(traffic_volume) AS total_volume, avg(traffic_speed) AS avg_speed
FROM enriched GROUP BY CAST(timestamp AS DATE), number_of_lanes, population_density
