-- Enriched readings in DuckDB, straight from typed readings: one row per row id whose
-- labels are known and measures complete, with a known time; rounding goes through the
-- shortest decimal text of the double, half away from zero.
SELECT
    row_id AS traffic_id,
    timestamp,
    CAST(hour(timestamp) AS INTEGER) AS hour,
    CASE WHEN hour(timestamp) BETWEEN 7 AND 9 THEN 'Morning Peak'
         WHEN hour(timestamp) BETWEEN 16 AND 18 THEN 'Evening Peak'
         ELSE 'Off Peak' END AS peak_category,
    CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
    weather_conditions AS weather_condition,
    traffic_incidents AS incident_type,
    number_of_lanes,
    population_density,
    congestion_level,
    traffic_volume, traffic_speed, traffic_density, travel_time, delay_reduction, queue_length_reduction, emission_levels,
    CAST(round(CAST(CAST(traffic_volume / nullif(traffic_density, 0) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS vehicles_per_unit_density,
    CAST(round(CAST(CAST(emission_levels * traffic_volume AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS total_emissions_estimate
FROM (
    SELECT DISTINCT ON (row_id) * FROM typed
    WHERE weather_conditions IN ('Clear', 'Rain', 'Snow', 'Fog', 'Extreme')
      AND traffic_incidents IN ('No Incident', 'Minor', 'Major')
      AND congestion_level IN ('Low', 'Medium', 'High')
      AND traffic_volume IS NOT NULL AND traffic_speed IS NOT NULL AND traffic_density IS NOT NULL
      AND travel_time IS NOT NULL AND delay_reduction IS NOT NULL
      AND queue_length_reduction IS NOT NULL AND emission_levels IS NOT NULL
)
WHERE timestamp IS NOT NULL
