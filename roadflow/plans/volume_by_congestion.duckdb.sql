-- Reference result of volume_by_congestion in DuckDB, over the source tables registered as views.
SELECT congestion_level, sum(traffic_volume) AS total_volume FROM enriched GROUP BY congestion_level ORDER BY congestion_level
