-- Reference result of report_scope_capped in DuckDB, over the source tables registered as views.
SELECT * FROM enriched WHERE traffic_id <= 61000
