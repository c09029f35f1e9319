-- Reference result of remove_outliers_exact in DuckDB, over the source tables registered as views.
WITH s0 AS (SELECT * FROM enriched),
q0 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT traffic_volume AS x, row_number() OVER (ORDER BY traffic_volume) AS r, count(*) OVER () AS n FROM s0 WHERE traffic_volume IS NOT NULL)
),
s1 AS (
    SELECT s0.* FROM s0, q0
    WHERE s0.traffic_volume BETWEEN q0.q1 - 1.5 * (q0.q3 - q0.q1) AND q0.q3 + 1.5 * (q0.q3 - q0.q1)
),
q1 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT traffic_speed AS x, row_number() OVER (ORDER BY traffic_speed) AS r, count(*) OVER () AS n FROM s1 WHERE traffic_speed IS NOT NULL)
),
s2 AS (
    SELECT s1.* FROM s1, q1
    WHERE s1.traffic_speed BETWEEN q1.q1 - 1.5 * (q1.q3 - q1.q1) AND q1.q3 + 1.5 * (q1.q3 - q1.q1)
),
q2 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT traffic_density AS x, row_number() OVER (ORDER BY traffic_density) AS r, count(*) OVER () AS n FROM s2 WHERE traffic_density IS NOT NULL)
),
s3 AS (
    SELECT s2.* FROM s2, q2
    WHERE s2.traffic_density BETWEEN q2.q1 - 1.5 * (q2.q3 - q2.q1) AND q2.q3 + 1.5 * (q2.q3 - q2.q1)
),
q3 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT travel_time AS x, row_number() OVER (ORDER BY travel_time) AS r, count(*) OVER () AS n FROM s3 WHERE travel_time IS NOT NULL)
),
s4 AS (
    SELECT s3.* FROM s3, q3
    WHERE s3.travel_time BETWEEN q3.q1 - 1.5 * (q3.q3 - q3.q1) AND q3.q3 + 1.5 * (q3.q3 - q3.q1)
),
q4 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT delay_reduction AS x, row_number() OVER (ORDER BY delay_reduction) AS r, count(*) OVER () AS n FROM s4 WHERE delay_reduction IS NOT NULL)
),
s5 AS (
    SELECT s4.* FROM s4, q4
    WHERE s4.delay_reduction BETWEEN q4.q1 - 1.5 * (q4.q3 - q4.q1) AND q4.q3 + 1.5 * (q4.q3 - q4.q1)
),
q5 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT queue_length_reduction AS x, row_number() OVER (ORDER BY queue_length_reduction) AS r, count(*) OVER () AS n FROM s5 WHERE queue_length_reduction IS NOT NULL)
),
s6 AS (
    SELECT s5.* FROM s5, q5
    WHERE s5.queue_length_reduction BETWEEN q5.q1 - 1.5 * (q5.q3 - q5.q1) AND q5.q3 + 1.5 * (q5.q3 - q5.q1)
),
q6 AS (
    SELECT max(x) FILTER (WHERE r = ceil(0.25 * n)) AS q1, max(x) FILTER (WHERE r = ceil(0.75 * n)) AS q3
    FROM (SELECT emission_levels AS x, row_number() OVER (ORDER BY emission_levels) AS r, count(*) OVER () AS n FROM s6 WHERE emission_levels IS NOT NULL)
),
s7 AS (
    SELECT s6.* FROM s6, q6
    WHERE s6.emission_levels BETWEEN q6.q1 - 1.5 * (q6.q3 - q6.q1) AND q6.q3 + 1.5 * (q6.q3 - q6.q1)
)
SELECT * FROM s7
