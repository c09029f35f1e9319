-- Typed readings in DuckDB: the feed's text cells parsed with the same rules as the
-- Spark jobs (exact number, integer and time forms after trimming white space), plus
-- each parsed source cell as src_<column> for the parse profiles.
SELECT
    Row_Id AS row_id,
    Sensor_Id AS sensor_id,
    CASE WHEN regexp_full_match(t_Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(t_Timestamp AS TIMESTAMP) END AS timestamp,
    CASE WHEN regexp_full_match(t_Traffic_Volume, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Traffic_Volume AS DOUBLE)) THEN TRY_CAST(t_Traffic_Volume AS DOUBLE) END AS traffic_volume,
    CASE WHEN regexp_full_match(t_Traffic_Speed, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Traffic_Speed AS DOUBLE)) THEN TRY_CAST(t_Traffic_Speed AS DOUBLE) END AS traffic_speed,
    CASE WHEN regexp_full_match(t_Traffic_Density, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Traffic_Density AS DOUBLE)) THEN TRY_CAST(t_Traffic_Density AS DOUBLE) END AS traffic_density,
    CASE WHEN regexp_full_match(t_Travel_Time, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Travel_Time AS DOUBLE)) THEN TRY_CAST(t_Travel_Time AS DOUBLE) END AS travel_time,
    CASE WHEN regexp_full_match(t_Delay_Reduction, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Delay_Reduction AS DOUBLE)) THEN TRY_CAST(t_Delay_Reduction AS DOUBLE) END AS delay_reduction,
    CASE WHEN regexp_full_match(t_Emission_Levels, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Emission_Levels AS DOUBLE)) THEN TRY_CAST(t_Emission_Levels AS DOUBLE) END AS emission_levels,
    CASE WHEN regexp_full_match(t_Queue_Length_Reduction, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Queue_Length_Reduction AS DOUBLE)) THEN TRY_CAST(t_Queue_Length_Reduction AS DOUBLE) END AS queue_length_reduction,
    Weather_Conditions AS weather_conditions,
    Traffic_Incidents AS traffic_incidents,
    Congestion_Level AS congestion_level,
    CASE WHEN regexp_full_match(t_Number_of_Lanes, '[+-]?[0-9]+') THEN TRY_CAST(t_Number_of_Lanes AS INTEGER) END AS number_of_lanes,
    CASE WHEN regexp_full_match(t_Population_Density, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t_Population_Density AS DOUBLE)) THEN TRY_CAST(t_Population_Density AS DOUBLE) END AS population_density,
    Timestamp AS src_Timestamp, Traffic_Volume AS src_Traffic_Volume, Traffic_Speed AS src_Traffic_Speed, Traffic_Density AS src_Traffic_Density, Travel_Time AS src_Travel_Time, Delay_Reduction AS src_Delay_Reduction, Emission_Levels AS src_Emission_Levels, Queue_Length_Reduction AS src_Queue_Length_Reduction, Number_of_Lanes AS src_Number_of_Lanes, Population_Density AS src_Population_Density
FROM (
    SELECT *, trim(Timestamp, {ws}) AS t_Timestamp, trim(Traffic_Volume, {ws}) AS t_Traffic_Volume, trim(Traffic_Speed, {ws}) AS t_Traffic_Speed, trim(Traffic_Density, {ws}) AS t_Traffic_Density, trim(Travel_Time, {ws}) AS t_Travel_Time, trim(Delay_Reduction, {ws}) AS t_Delay_Reduction, trim(Emission_Levels, {ws}) AS t_Emission_Levels, trim(Queue_Length_Reduction, {ws}) AS t_Queue_Length_Reduction, trim(Number_of_Lanes, {ws}) AS t_Number_of_Lanes, trim(Population_Density, {ws}) AS t_Population_Density
    FROM road_readings
)
