-- The two rider types with the highest share of electric-bike trips.
WITH sums AS (
    SELECT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS member_casual, sum(coalesce(electric_trips, 0)) AS e, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts GROUP BY 1
), shares AS (
    SELECT member_casual, e, t, CASE WHEN t = 0 THEN 0.0 ELSE CAST(e AS DOUBLE) / CAST(t AS DOUBLE) END AS electric_share
    FROM sums
), ranked AS (
    SELECT row_number() OVER (ORDER BY electric_share DESC, member_casual ASC) AS rank, * FROM shares
)
SELECT CAST(rank AS INTEGER) AS rank, member_casual, CAST(e AS BIGINT) AS electric_trips, CAST(t AS BIGINT) AS total_trips,
       electric_share
FROM ranked WHERE rank <= 2
