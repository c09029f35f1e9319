-- Reference result of volume_by_peak in DuckDB, over the source tables registered as views.
SELECT peak_category, sum(traffic_volume) AS total_volume FROM enriched
WHERE peak_category IN ('Morning Peak', 'Evening Peak')
GROUP BY peak_category ORDER BY peak_category = 'Evening Peak'
