-- Average trips per weekday and hour of each valid origin; the divisor is the
-- number of distinct dates of that weekday in the whole table.
WITH sums AS (
    SELECT start_station_name, day_of_week, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1, 2, 3
), days AS (
    SELECT day_of_week, count(DISTINCT date) AS dates FROM hour_facts GROUP BY day_of_week
)
SELECT s.start_station_name, s.day_of_week, s.hour, CAST(s.t AS BIGINT) AS total_trips,
       CASE WHEN d.dates = 0 THEN NULL ELSE CAST(s.t AS DOUBLE) / d.dates END AS avg_trips_per_day
FROM sums s LEFT JOIN days d ON d.day_of_week = s.day_of_week
