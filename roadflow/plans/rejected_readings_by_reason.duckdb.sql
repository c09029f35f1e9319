-- Reference result of rejected_readings_by_reason in DuckDB, over the source tables registered as views.
SELECT row_id, reason FROM (
    SELECT DISTINCT ON (row_id) row_id,
        CASE
            WHEN NOT coalesce(weather_conditions IN ('Clear', 'Rain', 'Snow', 'Fog', 'Extreme'), false) THEN 'unknown_weather'
            WHEN NOT coalesce(traffic_incidents IN ('No Incident', 'Minor', 'Major'), false) THEN 'unknown_incident'
            WHEN NOT coalesce(congestion_level IN ('Low', 'Medium', 'High'), false) THEN 'unknown_congestion'
            WHEN traffic_volume IS NULL OR traffic_speed IS NULL OR traffic_density IS NULL OR travel_time IS NULL
                 OR delay_reduction IS NULL OR queue_length_reduction IS NULL OR emission_levels IS NULL THEN 'missing_measure'
        END AS reason
    FROM typed
)
WHERE reason IS NOT NULL
