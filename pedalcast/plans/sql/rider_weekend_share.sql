-- Share of each rider type's trips made at weekends.
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual,
           sum(CASE WHEN is_weekend = 1 THEN (coalesce(classic_trips, 0) + coalesce(electric_trips, 0)) ELSE 0 END) AS we,
           sum(CASE WHEN is_weekend = 0 THEN (coalesce(classic_trips, 0) + coalesce(electric_trips, 0)) ELSE 0 END) AS wd
    FROM hour_facts GROUP BY 1
)
SELECT member_casual, CAST(we AS BIGINT) AS weekend_trips, CAST(wd AS BIGINT) AS weekday_trips,
       CASE WHEN we + wd = 0 THEN 0.0 ELSE CAST(we AS DOUBLE) / CAST(we + wd AS DOUBLE) END AS weekend_share
FROM sums
