-- Top five hours by demand for weekdays (is_weekend 0) and weekends (1).
WITH sums AS (
    SELECT is_weekend, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS total_trips
    FROM hour_facts WHERE is_weekend IN (0, 1) GROUP BY is_weekend, hour
), ranked AS (
    SELECT is_weekend, row_number() OVER (PARTITION BY is_weekend ORDER BY total_trips DESC, hour ASC) AS rank,
           hour, total_trips
    FROM sums
)
SELECT is_weekend, CAST(rank AS INTEGER) AS rank, hour, CAST(total_trips AS BIGINT) AS total_trips
FROM ranked WHERE rank <= 5
