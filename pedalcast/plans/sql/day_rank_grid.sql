-- Top five hours per day of the week: one row per rank, one column per day,
-- each cell the hour as two digits and the total in parentheses.
WITH sums AS (
    SELECT day_of_week, hour, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS total_trips FROM hour_facts GROUP BY day_of_week, hour
), ranked AS (
    SELECT day_of_week, row_number() OVER (PARTITION BY day_of_week ORDER BY total_trips DESC, hour ASC) AS rank,
           hour, total_trips
    FROM sums
), c AS (
    SELECT rank, day_of_week, lpad(CAST(hour AS VARCHAR), 2, '0') || '(' || CAST(total_trips AS VARCHAR) || ')' AS cell
    FROM ranked WHERE rank <= 5
), ranks AS (
    SELECT CAST(range + 1 AS INTEGER) AS rank FROM range(5)
)
SELECT r.rank,
       coalesce(max(CASE WHEN c.day_of_week = 1 THEN c.cell END), '') AS sun,
       coalesce(max(CASE WHEN c.day_of_week = 2 THEN c.cell END), '') AS mon,
       coalesce(max(CASE WHEN c.day_of_week = 3 THEN c.cell END), '') AS tue,
       coalesce(max(CASE WHEN c.day_of_week = 4 THEN c.cell END), '') AS wed,
       coalesce(max(CASE WHEN c.day_of_week = 5 THEN c.cell END), '') AS thu,
       coalesce(max(CASE WHEN c.day_of_week = 6 THEN c.cell END), '') AS fri,
       coalesce(max(CASE WHEN c.day_of_week = 7 THEN c.cell END), '') AS sat
FROM ranks r LEFT JOIN c ON c.rank = r.rank
GROUP BY r.rank
