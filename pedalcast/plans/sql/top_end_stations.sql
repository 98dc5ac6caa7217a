-- The ten busiest valid destination stations by summed demand.
WITH sums AS (
    SELECT end_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t FROM hour_facts WHERE (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1
), ranked AS (
    SELECT row_number() OVER (ORDER BY t DESC, station_name ASC) AS rank, station_name, t FROM sums
)
SELECT CAST(rank AS INTEGER) AS rank, station_name, CAST(t AS BIGINT) AS total_trips FROM ranked WHERE rank <= 10
