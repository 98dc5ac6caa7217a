-- Share of each rider type's trips between valid stations that end where they started.
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t,
           sum(CASE WHEN start_station_name = end_station_name THEN (coalesce(classic_trips, 0) + coalesce(electric_trips, 0)) ELSE 0 END) AS r
    FROM hour_facts
    WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') AND (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown')
    GROUP BY 1
)
SELECT member_casual, CAST(t AS BIGINT) AS total_trips, CAST(r AS BIGINT) AS round_trips,
       CASE WHEN t = 0 THEN 0.0 ELSE CAST(r AS DOUBLE) / CAST(t AS DOUBLE) END AS round_trip_share
FROM sums
