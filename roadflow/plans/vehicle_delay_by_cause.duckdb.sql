WITH normal AS (
    SELECT number_of_lanes AS lanes, population_density AS density, quantile_disc(travel_time, 0.5) AS normal_time
    FROM enriched
    WHERE peak_category = 'Off Peak' AND weather_condition = 'Clear' AND incident_type = 'No Incident'
    GROUP BY ALL
), delays AS (
    SELECT number_of_lanes, population_density, normal_time, incident_type <> 'No Incident' AS incident, weather_condition <> 'Clear' AS weather,
           CASE WHEN normal_time IS NOT NULL
                THEN greatest(traffic_volume, 0) * greatest(travel_time - normal_time, 0) / 60 END AS delay
    FROM enriched LEFT JOIN normal
        ON number_of_lanes IS NOT DISTINCT FROM lanes AND population_density IS NOT DISTINCT FROM density
)
SELECT number_of_lanes, population_density, count(*) AS readings, max(normal_time) AS normal_time,
       sum(CASE WHEN incident THEN delay ELSE delay * 0 END) AS incident_delay,
       sum(CASE WHEN weather AND NOT incident THEN delay ELSE delay * 0 END) AS weather_delay,
       sum(CASE WHEN NOT weather AND NOT incident THEN delay ELSE delay * 0 END) AS demand_delay,
       sum(delay) AS total_delay
FROM delays
GROUP BY ALL
