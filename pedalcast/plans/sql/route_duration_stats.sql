-- Per directed route between valid stations: rows, trips, trip-weighted mean
-- duration and the range of the hourly mean durations.
SELECT start_station_name, end_station_name, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS BIGINT) AS total_trips,
       CASE WHEN sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) = 0 THEN NULL ELSE sum(avg_duration_min * (coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) / CAST(sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS DOUBLE) END
           AS weighted_avg_duration_min,
       min(avg_duration_min) AS min_avg_duration_min, max(avg_duration_min) AS max_avg_duration_min
FROM hour_facts
WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') AND (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown')
GROUP BY start_station_name, end_station_name
