-- Reference result of sensor_location_conflicts in DuckDB, over the source tables registered as views.
SELECT sensor_id, count(*) AS locations, CAST(sum(n) AS BIGINT) AS readings
FROM (
    SELECT sensor_id, number_of_lanes, population_density, count(*) AS n FROM typed
    WHERE sensor_id IS NOT NULL AND number_of_lanes IS NOT NULL AND population_density IS NOT NULL
    GROUP BY sensor_id, number_of_lanes, population_density
)
GROUP BY sensor_id
HAVING count(*) > 1
