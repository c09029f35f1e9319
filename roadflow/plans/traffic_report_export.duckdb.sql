-- Reference result of traffic_report_export in DuckDB, over the source tables registered as views.
SELECT 'weather' AS report, weather_condition AS label, sum(traffic_volume) AS total_volume FROM enriched GROUP BY weather_condition
UNION ALL
SELECT 'peak', peak_category, sum(traffic_volume) FROM enriched WHERE peak_category <> 'Off Peak' GROUP BY peak_category
UNION ALL
SELECT 'congestion', congestion_level, sum(traffic_volume) FROM enriched GROUP BY congestion_level
