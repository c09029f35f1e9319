-- Reference result of enriched_csv_export in DuckDB, over the source tables registered as views.
SELECT * FROM enriched
