-- Trips, bike-type split and trip-weighted mean duration per rider type
-- (trimmed, lower-cased, null as empty text).
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t,
           sum(coalesce(classic_trips, 0)) AS c, sum(coalesce(electric_trips, 0)) AS e,
           sum(coalesce(avg_duration_min, 0.0) * (coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS w
    FROM hour_facts GROUP BY 1
)
SELECT member_casual, CAST(t AS BIGINT) AS total_trips, CAST(c AS BIGINT) AS classic_trips,
       CAST(e AS BIGINT) AS electric_trips, CASE WHEN t = 0 THEN 0.0 ELSE w / CAST(t AS DOUBLE) END AS avg_duration_min
FROM sums
