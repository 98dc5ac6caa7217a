-- Exact lower quartiles of hourly departures per valid origin station: with a
-- station's n station-hour demands sorted, the q-quantile is the value at rank
-- max(1, ceil(q * n)).
WITH hours AS (
    SELECT start_station_name, date, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS d
    FROM hour_facts
    WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown')
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT start_station_name, d,
           row_number() OVER (PARTITION BY start_station_name ORDER BY d) AS rn,
           count(*) OVER (PARTITION BY start_station_name) AS n
    FROM hours
)
SELECT start_station_name,
       CAST(n AS BIGINT) AS station_hours,
       CAST(min(CASE WHEN rn >= greatest(1, ceil(0.25 * n)) THEN d END) AS BIGINT) AS p25,
       CAST(min(CASE WHEN rn >= greatest(1, ceil(0.5 * n)) THEN d END) AS BIGINT) AS p50,
       CAST(min(CASE WHEN rn >= greatest(1, ceil(0.75 * n)) THEN d END) AS BIGINT) AS p75,
       CAST(max(d) AS BIGINT) AS max_demand
FROM ranked
GROUP BY start_station_name, n
