-- Hours whose summed weekday demand varies least across the days of the week.
WITH sums AS (
    SELECT hour, day_of_week, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS trips FROM hour_facts GROUP BY hour, day_of_week
), per_hour AS (
    SELECT hour, min(trips) AS mn, max(trips) AS mx, sum(trips) AS total, count(*) AS days FROM sums GROUP BY hour
), spread AS (
    SELECT hour, mn, mx, mx - mn AS demand_range, CASE WHEN CAST(days AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(100 AS HUGEINT) * (total)) < 0) <> (CAST(days AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(100 AS HUGEINT) * (total))) + abs(CAST(days AS HUGEINT))) // (2 * abs(CAST(days AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_daily_demand FROM per_hour
)
SELECT hour, CAST(mn AS BIGINT) AS min_daily_demand, CAST(mx AS BIGINT) AS max_daily_demand,
       avg_daily_demand, CAST(demand_range AS BIGINT) AS demand_range
FROM spread
ORDER BY demand_range ASC, avg_daily_demand DESC, hour ASC
LIMIT 10
