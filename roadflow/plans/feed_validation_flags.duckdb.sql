-- Reference result of feed_validation_flags in DuckDB, over the source tables registered as views.
SELECT row_id, v AS valid, v AND traffic_speed < 5.0 AS alert
FROM (
    SELECT DISTINCT ON (row_id) row_id, traffic_speed,
        coalesce(timestamp IS NOT NULL AND traffic_volume >= 0 AND traffic_speed >= 0 AND traffic_density >= 0
                 AND travel_time >= 0 AND emission_levels >= 0, false) AS v
    FROM typed
)
