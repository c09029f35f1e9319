-- Reference result of drop_missing_keys in DuckDB, over the source tables registered as views.
SELECT row_id, sensor_id, timestamp, traffic_volume, traffic_speed, traffic_density, travel_time,
       delay_reduction, emission_levels, queue_length_reduction, weather_conditions, traffic_incidents,
       congestion_level, number_of_lanes, population_density
FROM typed
WHERE timestamp IS NOT NULL AND traffic_volume IS NOT NULL AND traffic_speed IS NOT NULL AND traffic_density IS NOT NULL
