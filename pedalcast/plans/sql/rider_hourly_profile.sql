-- How each rider type's trips spread over the hours of the day.
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t FROM hour_facts GROUP BY 1, 2
), totals AS (
    SELECT member_casual, hour, t, sum(t) OVER (PARTITION BY member_casual) AS rider_total FROM sums
)
SELECT member_casual, hour, CAST(t AS BIGINT) AS total_trips,
       CASE WHEN rider_total = 0 THEN 0.0 ELSE CAST(t AS DOUBLE) / CAST(rider_total AS DOUBLE) END AS share_of_rider
FROM totals
