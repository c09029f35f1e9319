-- Reference result of load_time_location_dimensions in DuckDB, over the source tables registered as views.
SELECT 'dim_time' AS table_name, count(*) AS members FROM (SELECT DISTINCT timestamp FROM typed)
UNION ALL
SELECT 'dim_location', count(*) FROM (SELECT DISTINCT number_of_lanes, population_density FROM typed)
