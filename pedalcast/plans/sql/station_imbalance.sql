-- Stations (names as stored) with the largest gap between departures and arrivals.
WITH outgoing AS (
    SELECT start_station_name AS name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS o FROM hour_facts GROUP BY 1
), incoming AS (
    SELECT end_station_name AS name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS i FROM hour_facts GROUP BY 1
), flows AS (
    SELECT coalesce(o.name, i.name) AS station_name, coalesce(o.o, 0) AS o, coalesce(i.i, 0) AS i
    FROM outgoing o FULL OUTER JOIN incoming i ON o.name = i.name
)
SELECT station_name, CAST(o AS BIGINT) AS outgoing_trips, CAST(i AS BIGINT) AS incoming_trips,
       CAST(o - i AS BIGINT) AS net_difference, CAST(abs(o - i) AS BIGINT) AS absolute_imbalance
FROM flows
ORDER BY abs(o - i) DESC, station_name ASC NULLS LAST
LIMIT 10
