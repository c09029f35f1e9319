-- Reference result of emissions_by_weather_and_peak in DuckDB, over the source tables registered as views.
SELECT weather_condition, peak_category, count(*) AS readings,
       sum(total_emissions_estimate) AS total_emissions, sum(traffic_volume) AS total_volume
FROM enriched GROUP BY weather_condition, peak_category
