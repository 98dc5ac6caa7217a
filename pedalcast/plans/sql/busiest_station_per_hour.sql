-- The valid origin with the most trips in each hour of the day.
WITH sums AS (
    SELECT hour, start_station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1, 2
), ranked AS (
    SELECT hour, start_station_name, t,
           row_number() OVER (PARTITION BY hour ORDER BY t DESC, start_station_name ASC) AS rn
    FROM sums
)
SELECT hour, start_station_name, CAST(t AS BIGINT) AS total_trips FROM ranked WHERE rn = 1
