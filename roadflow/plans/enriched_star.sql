-- Enriched readings: every fact with a known reading time, joined to its five
-- dimensions, with the peak category and two derived metrics rounded to 2 decimals.
-- :max_id optionally caps the fact ids in scope; NULL keeps every fact.
WITH known_time AS (
    SELECT time_id, timestamp, hour, day_of_week
    FROM dim_time
    WHERE timestamp IS NOT NULL
)
SELECT
    f.traffic_id,
    t.timestamp,
    t.hour,
    CASE
        WHEN t.hour BETWEEN 7 AND 9 THEN 'Morning Peak'
        WHEN t.hour BETWEEN 16 AND 18 THEN 'Evening Peak'
        ELSE 'Off Peak'
    END AS peak_category,
    t.day_of_week,
    w.weather_condition,
    i.incident_type,
    l.number_of_lanes,
    l.population_density,
    c.congestion_level,
    f.traffic_volume,
    f.traffic_speed,
    f.traffic_density,
    f.travel_time,
    f.delay_reduction,
    f.queue_length_reduction,
    f.emission_levels,
    round(try_divide(f.traffic_volume, nullif(f.traffic_density, 0)), 2) AS vehicles_per_unit_density,
    round(f.emission_levels * f.traffic_volume, 2) AS total_emissions_estimate
FROM fact_traffic AS f
JOIN known_time AS t USING (time_id)
JOIN dim_weather AS w USING (weather_id)
JOIN dim_incident AS i USING (incident_id)
JOIN dim_location AS l USING (location_id)
JOIN dim_congestion AS c USING (congestion_id)
WHERE CAST(:max_id AS BIGINT) IS NULL OR f.traffic_id <= CAST(:max_id AS BIGINT)
