-- Reference result of row_frequencies in DuckDB, over the source tables registered as views.
SELECT *, CAST(1 AS BIGINT) AS n FROM enriched
WHERE COLUMNS(*) IS NOT NULL
