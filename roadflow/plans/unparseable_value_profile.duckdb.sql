-- Reference result of unparseable_value_profile in DuckDB, over the source tables registered as views.
SELECT 'Timestamp' AS column_name, count(*) FILTER (WHERE src_Timestamp IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Timestamp IS NOT NULL AND timestamp IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Traffic_Volume' AS column_name, count(*) FILTER (WHERE src_Traffic_Volume IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Traffic_Volume IS NOT NULL AND traffic_volume IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Traffic_Speed' AS column_name, count(*) FILTER (WHERE src_Traffic_Speed IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Traffic_Speed IS NOT NULL AND traffic_speed IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Traffic_Density' AS column_name, count(*) FILTER (WHERE src_Traffic_Density IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Traffic_Density IS NOT NULL AND traffic_density IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Travel_Time' AS column_name, count(*) FILTER (WHERE src_Travel_Time IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Travel_Time IS NOT NULL AND travel_time IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Delay_Reduction' AS column_name, count(*) FILTER (WHERE src_Delay_Reduction IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Delay_Reduction IS NOT NULL AND delay_reduction IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Emission_Levels' AS column_name, count(*) FILTER (WHERE src_Emission_Levels IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Emission_Levels IS NOT NULL AND emission_levels IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Queue_Length_Reduction' AS column_name, count(*) FILTER (WHERE src_Queue_Length_Reduction IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Queue_Length_Reduction IS NOT NULL AND queue_length_reduction IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Number_of_Lanes' AS column_name, count(*) FILTER (WHERE src_Number_of_Lanes IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Number_of_Lanes IS NOT NULL AND number_of_lanes IS NULL) AS unparseable FROM typed
UNION ALL
SELECT 'Population_Density' AS column_name, count(*) FILTER (WHERE src_Population_Density IS NULL) AS source_nulls, count(*) FILTER (WHERE src_Population_Density IS NOT NULL AND population_density IS NULL) AS unparseable FROM typed
