-- The busiest routes (names as stored) during the three busiest hours.
WITH hours AS (
    SELECT hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t FROM hour_facts GROUP BY hour
), peaks AS (
    SELECT hour FROM hours ORDER BY t DESC, hour ASC LIMIT 3
), routes AS (
    SELECT start_station_name, end_station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts WHERE hour IN (SELECT hour FROM peaks)
    GROUP BY 1, 2
)
SELECT start_station_name, end_station_name, CAST(t AS BIGINT) AS total_route_demand
FROM routes
ORDER BY t DESC, start_station_name ASC NULLS LAST, end_station_name ASC NULLS LAST
LIMIT 10
