-- Per rider type as stored: trips, weighted mean duration, range and exact
-- lower median of the hourly mean durations, distinct routes.
WITH base AS (
    SELECT member_casual, (coalesce(classic_trips, 0) + coalesce(electric_trips, 0)) AS d, avg_duration_min AS a, start_station_name AS s, end_station_name AS e
    FROM hour_facts
), groups AS (
    SELECT member_casual, sum(d) AS t, sum(a * d) AS w, min(a) AS mn, max(a) AS mx,
           count(DISTINCT CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN s || ' -> ' || e END) AS routes
    FROM base GROUP BY member_casual
), ordered AS (
    SELECT member_casual, a, row_number() OVER (PARTITION BY member_casual ORDER BY a) AS rn,
           count(*) OVER (PARTITION BY member_casual) AS n
    FROM base WHERE a IS NOT NULL AND NOT isnan(a)
), medians AS (
    SELECT member_casual, min(a) AS med FROM ordered WHERE rn >= ceil(0.5 * n) GROUP BY member_casual
)
SELECT g.member_casual, CAST(g.t AS BIGINT) AS total_trips,
       CAST(round(CAST(CAST(g.w / CAST(g.t AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS weighted_avg_duration_min,
       CAST(round(CAST(CAST(g.mn AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS min_avg_duration_min, CAST(round(CAST(CAST(g.mx AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS max_avg_duration_min,
       CAST(round(CAST(CAST(m.med AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE) AS median_avg_duration_min, CAST(g.routes AS BIGINT) AS distinct_routes
FROM groups g LEFT JOIN medians m ON m.member_casual IS NOT DISTINCT FROM g.member_casual
WHERE g.t <> 0
ORDER BY g.t DESC
