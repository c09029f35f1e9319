-- Reference result of location_peak_share in DuckDB, over the source tables registered as views.
SELECT number_of_lanes, population_density, CAST(timestamp AS DATE) AS reading_date,
       sum(traffic_volume) AS total_volume,
       CASE WHEN sum(traffic_volume) <> 0
            THEN sum(CASE WHEN peak_category = 'Morning Peak' THEN traffic_volume ELSE 0 END) / sum(traffic_volume) END AS morning_share,
       CASE WHEN sum(traffic_volume) <> 0
            THEN sum(CASE WHEN peak_category = 'Evening Peak' THEN traffic_volume ELSE 0 END) / sum(traffic_volume) END AS evening_share
FROM enriched
GROUP BY number_of_lanes, population_density, CAST(timestamp AS DATE)
