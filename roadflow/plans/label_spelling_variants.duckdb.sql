-- Reference result of label_spelling_variants in DuckDB, over the source tables registered as views.
WITH labels(column_name, label) AS (
    VALUES ('Weather_Conditions', 'Clear'), ('Weather_Conditions', 'Rain'), ('Weather_Conditions', 'Snow'),
           ('Weather_Conditions', 'Fog'), ('Weather_Conditions', 'Extreme'),
           ('Traffic_Incidents', 'No Incident'), ('Traffic_Incidents', 'Minor'), ('Traffic_Incidents', 'Major'),
           ('Congestion_Level', 'Low'), ('Congestion_Level', 'Medium'), ('Congestion_Level', 'High')
), cells AS (
    SELECT 'Weather_Conditions' AS column_name, Weather_Conditions AS text FROM road_readings
    UNION ALL SELECT 'Traffic_Incidents', Traffic_Incidents FROM road_readings
    UNION ALL SELECT 'Congestion_Level', Congestion_Level FROM road_readings
), counted AS (
    SELECT column_name, text, count(*) AS rows FROM cells
    WHERE text IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.column_name = cells.column_name AND l.label = cells.text)
    GROUP BY column_name, text
)
SELECT c.column_name, c.text, c.rows, l.label AS suggested_label
FROM counted c
LEFT JOIN labels l ON l.column_name = c.column_name AND lower(l.label) = lower(trim(c.text, {ws}))
