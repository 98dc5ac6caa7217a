-- Departures minus arrivals per valid station and date.
WITH dep AS (
    SELECT date, start_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS departures
    FROM hour_facts WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY date, start_station_name
), arr AS (
    SELECT date, end_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS arrivals
    FROM hour_facts WHERE (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY date, end_station_name
), joined AS (
    SELECT coalesce(dep.date, arr.date) AS date, coalesce(dep.station_name, arr.station_name) AS station_name,
           coalesce(dep.departures, 0) AS departures, coalesce(arr.arrivals, 0) AS arrivals
    FROM dep FULL OUTER JOIN arr ON dep.date IS NOT DISTINCT FROM arr.date AND dep.station_name = arr.station_name
)
SELECT date, station_name, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(departures - arrivals AS BIGINT) AS net_flow,
       CAST(abs(departures - arrivals) AS BIGINT) AS absolute_imbalance
FROM joined
