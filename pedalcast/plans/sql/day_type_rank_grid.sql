-- Weekend and weekday top-five hours side by side, one row per rank.
WITH sums AS (
    SELECT is_weekend, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS total_trips
    FROM hour_facts WHERE is_weekend IN (0, 1) GROUP BY is_weekend, hour
), ranked AS (
    SELECT is_weekend, row_number() OVER (PARTITION BY is_weekend ORDER BY total_trips DESC, hour ASC) AS rank,
           hour, total_trips
    FROM sums
), weekend AS (
    SELECT rank, hour, total_trips FROM ranked WHERE is_weekend = 1 AND rank <= 5
), weekday AS (
    SELECT rank, hour, total_trips FROM ranked WHERE is_weekend = 0 AND rank <= 5
)
SELECT CAST(coalesce(we.rank, wd.rank) AS INTEGER) AS rank,
       we.hour AS weekend_hour, CAST(we.total_trips AS BIGINT) AS weekend_trips,
       wd.hour AS weekday_hour, CAST(wd.total_trips AS BIGINT) AS weekday_trips
FROM weekend we FULL OUTER JOIN weekday wd ON we.rank = wd.rank
