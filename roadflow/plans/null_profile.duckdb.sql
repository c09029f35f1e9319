-- Reference result of null_profile in DuckDB, over the source tables registered as views.
SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE sensor_id IS NULL) AS sensor_id,
    count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
    count(*) FILTER (WHERE traffic_volume IS NULL) AS traffic_volume,
    count(*) FILTER (WHERE traffic_speed IS NULL) AS traffic_speed,
    count(*) FILTER (WHERE traffic_density IS NULL) AS traffic_density,
    count(*) FILTER (WHERE travel_time IS NULL) AS travel_time,
    count(*) FILTER (WHERE delay_reduction IS NULL) AS delay_reduction,
    count(*) FILTER (WHERE emission_levels IS NULL) AS emission_levels,
    count(*) FILTER (WHERE queue_length_reduction IS NULL) AS queue_length_reduction,
    count(*) FILTER (WHERE weather_conditions IS NULL) AS weather_conditions,
    count(*) FILTER (WHERE traffic_incidents IS NULL) AS traffic_incidents,
    count(*) FILTER (WHERE congestion_level IS NULL) AS congestion_level,
    count(*) FILTER (WHERE number_of_lanes IS NULL) AS number_of_lanes,
    count(*) FILTER (WHERE population_density IS NULL) AS population_density
FROM typed
