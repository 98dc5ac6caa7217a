-- The ten busiest hours of the day by summed demand.
WITH sums AS (
    SELECT hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS total_trips FROM hour_facts GROUP BY hour
), ranked AS (
    SELECT row_number() OVER (ORDER BY total_trips DESC, hour ASC) AS rank, hour, total_trips FROM sums
)
SELECT CAST(rank AS INTEGER) AS rank, hour, CAST(total_trips AS BIGINT) AS total_trips
FROM ranked WHERE rank <= 10
