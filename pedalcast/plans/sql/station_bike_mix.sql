-- Electric and classic percentages at the ten busiest origins (names as stored).
WITH sums AS (
    SELECT start_station_name, sum(coalesce(electric_trips, 0)) AS e, sum(coalesce(classic_trips, 0)) AS c
    FROM hour_facts GROUP BY 1
)
SELECT start_station_name, CAST(e AS BIGINT) AS total_electric_trips, CAST(c AS BIGINT) AS total_classic_trips,
       CAST(e + c AS BIGINT) AS total_trips,
       CASE WHEN CAST(e + c AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(10000 AS HUGEINT) * (e)) < 0) <> (CAST(e + c AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(10000 AS HUGEINT) * (e))) + abs(CAST(e + c AS HUGEINT))) // (2 * abs(CAST(e + c AS HUGEINT)))) AS DOUBLE) / 100 END AS electric_share_percent,
       CASE WHEN CAST(e + c AS HUGEINT) = 0 THEN NULL ELSE CAST((CASE WHEN ((CAST(10000 AS HUGEINT) * (c)) < 0) <> (CAST(e + c AS HUGEINT) < 0) THEN -1 ELSE 1 END) * ((2 * abs((CAST(10000 AS HUGEINT) * (c))) + abs(CAST(e + c AS HUGEINT))) // (2 * abs(CAST(e + c AS HUGEINT)))) AS DOUBLE) / 100 END AS classic_share_percent
FROM sums
WHERE e + c <> 0
ORDER BY e + c DESC, start_station_name ASC NULLS LAST
LIMIT 10
