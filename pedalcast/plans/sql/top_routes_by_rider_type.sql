-- The five busiest directed routes between valid stations for each rider type.
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual, start_station_name, end_station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts
    WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') AND (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown')
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT member_casual,
           row_number() OVER (PARTITION BY member_casual
                              ORDER BY t DESC, start_station_name ASC, end_station_name ASC) AS rank,
           start_station_name, end_station_name, t
    FROM sums
)
SELECT member_casual, CAST(rank AS INTEGER) AS rank, start_station_name, end_station_name, CAST(t AS BIGINT) AS total_trips
FROM ranked WHERE rank <= 5
