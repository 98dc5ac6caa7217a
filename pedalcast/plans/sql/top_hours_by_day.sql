-- Top five hours by demand within each day of the week.
WITH sums AS (
    SELECT day_of_week, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS total_trips FROM hour_facts GROUP BY day_of_week, hour
), ranked AS (
    SELECT day_of_week, row_number() OVER (PARTITION BY day_of_week ORDER BY total_trips DESC, hour ASC) AS rank,
           hour, total_trips
    FROM sums
)
SELECT day_of_week, CAST(rank AS INTEGER) AS rank, hour, CAST(total_trips AS BIGINT) AS total_trips
FROM ranked WHERE rank <= 5
