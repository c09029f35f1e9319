-- Reference result of duplicate_source_rows in DuckDB, over the source tables registered as views.
SELECT Row_Id AS row_id, CAST(sum(c) AS BIGINT) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS c FROM road_readings GROUP BY ALL)
GROUP BY Row_Id
HAVING sum(c) > 1
