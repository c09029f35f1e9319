SELECT number_of_lanes, population_density, peak_category, count(*) AS readings,
       quantile_disc(travel_time, 0.5) AS typical_time, quantile_disc(travel_time, 0.95) AS late_time,
       CASE WHEN quantile_disc(travel_time, 0.5) > 0
            THEN quantile_disc(travel_time, 0.95) / quantile_disc(travel_time, 0.5) END AS reliability_index
FROM enriched
GROUP BY ALL
