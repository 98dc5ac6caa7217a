-- Per hour of day and valid station: departures and arrivals summed over the
-- dated fact rows, the number of days covered, the mean daily net outflow, and
-- the station's rank within the hour by net outflow (largest first, ties by name).
WITH dated AS (
    SELECT * FROM hour_facts WHERE date IS NOT NULL AND hour IS NOT NULL
), days AS (
    SELECT count(DISTINCT date) AS n FROM dated
), dep AS (
    SELECT hour, start_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS departures
    FROM dated WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1, 2
), arr AS (
    SELECT hour, end_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS arrivals
    FROM dated WHERE (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1, 2
), flows AS (
    SELECT coalesce(dep.hour, arr.hour) AS hour, coalesce(dep.station_name, arr.station_name) AS station_name,
           coalesce(dep.departures, 0) AS departures, coalesce(arr.arrivals, 0) AS arrivals
    FROM dep FULL OUTER JOIN arr ON dep.hour = arr.hour AND dep.station_name = arr.station_name
)
SELECT hour,
       row_number() OVER (PARTITION BY hour ORDER BY departures - arrivals DESC, station_name ASC) AS rank,
       station_name, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       (SELECT n FROM days) AS days, CAST(departures - arrivals AS DOUBLE) / (SELECT n FROM days) AS expected_net_outflow
FROM flows
