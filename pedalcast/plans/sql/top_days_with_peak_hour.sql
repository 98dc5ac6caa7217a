-- The three busiest days of the week, each with its busiest hour.
WITH sums AS (
    SELECT day_of_week, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS trips FROM hour_facts GROUP BY day_of_week, hour
), days AS (
    SELECT day_of_week, sum(trips) AS total_trips FROM sums GROUP BY day_of_week
), peaks AS (
    SELECT day_of_week, hour, trips,
           row_number() OVER (PARTITION BY day_of_week ORDER BY trips DESC, hour ASC) AS rn
    FROM sums
), ranked AS (
    SELECT row_number() OVER (ORDER BY d.total_trips DESC, d.day_of_week ASC) AS rank,
           d.day_of_week, d.total_trips, p.hour AS peak_hour, p.trips AS peak_trips
    FROM days d JOIN peaks p ON p.day_of_week = d.day_of_week AND p.rn = 1
)
SELECT CAST(rank AS INTEGER) AS rank, day_of_week,
       CASE day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' WHEN 4 THEN 'Wednesday'
            WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday'
            ELSE 'Unknown(' || CAST(day_of_week AS VARCHAR) || ')' END AS day_name,
       CAST(total_trips AS BIGINT) AS total_trips, peak_hour, CAST(peak_trips AS BIGINT) AS peak_trips
FROM ranked WHERE rank <= 3
