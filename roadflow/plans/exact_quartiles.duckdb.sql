-- Reference result of exact_quartiles in DuckDB, over the source tables registered as views.
WITH long AS (
    UNPIVOT (SELECT traffic_volume, traffic_speed, traffic_density, travel_time, delay_reduction,
                    queue_length_reduction, emission_levels FROM enriched)
    ON traffic_volume, traffic_speed, traffic_density, travel_time, delay_reduction, queue_length_reduction, emission_levels
    INTO NAME measure VALUE x
), ranked AS (
    SELECT measure, x, row_number() OVER (PARTITION BY measure ORDER BY x) AS r, count(*) OVER (PARTITION BY measure) AS n
    FROM long WHERE x IS NOT NULL
)
SELECT measure,
       max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1,
       max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
FROM ranked GROUP BY measure
