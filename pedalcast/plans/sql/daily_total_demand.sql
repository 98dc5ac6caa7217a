-- Total, classic and electric trips for every calendar date.
WITH sums AS (
    SELECT date, sum(coalesce(classic_trips, 0)) AS c, sum(coalesce(electric_trips, 0)) AS e
    FROM hour_facts GROUP BY date
)
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(c + e AS BIGINT) AS total_trips,
       CAST(c AS BIGINT) AS classic_trips, CAST(e AS BIGINT) AS electric_trips,
       CASE WHEN c + e = 0 THEN NULL ELSE CAST(e AS DOUBLE) / CAST(c + e AS DOUBLE) END AS electric_share
FROM sums
