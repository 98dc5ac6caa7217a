-- Classic and electric totals and percentages per day of the week.
WITH sums AS (
    SELECT day_of_week, sum(coalesce(classic_trips, 0)) AS c, sum(coalesce(electric_trips, 0)) AS e
    FROM hour_facts GROUP BY day_of_week
)
SELECT day_of_week, CAST(c AS BIGINT) AS total_classic_trips, CAST(e AS BIGINT) AS total_electric_trips,
       CAST(c + e AS BIGINT) AS total_trips,
       CASE WHEN CAST(c + e AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(10000 AS HUGEINT) * (e)) < 0) <> (CAST(c + e AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(10000 AS HUGEINT) * (e))) + abs(CAST(c + e AS HUGEINT))) // (2 * abs(CAST(c + e AS HUGEINT)))) AS DOUBLE) / 100 END AS electric_share_percent,
       CASE WHEN CAST(c + e AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(10000 AS HUGEINT) * (c)) < 0) <> (CAST(c + e AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(10000 AS HUGEINT) * (c))) + abs(CAST(c + e AS HUGEINT))) // (2 * abs(CAST(c + e AS HUGEINT)))) AS DOUBLE) / 100 END AS classic_share_percent
FROM sums
