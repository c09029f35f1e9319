-- Reference result of incident_impact_on_speed in DuckDB, over the source tables registered as views.
SELECT incident_type, count(*) AS readings, avg(traffic_speed) AS avg_speed, avg(travel_time) AS avg_travel_time,
       avg(CASE WHEN traffic_speed < 5.0 THEN 1.0 ELSE 0.0 END) AS low_speed_share
FROM enriched GROUP BY incident_type
