-- Reference result of dim_time_members in DuckDB, over the source tables registered as views.
SELECT DISTINCT
    coalesce(epoch_us(timestamp), CAST(-9223372036854775807 AS BIGINT) - 1) AS time_id,
    timestamp,
    CAST(hour(timestamp) AS INTEGER) AS hour,
    CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week
FROM typed
