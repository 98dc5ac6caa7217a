-- The five busiest valid origins in each calendar month.
WITH sums AS (
    SELECT strftime(date, '%Y-%m') AS year_month, start_station_name AS station_name, sum((coalesce(classic_trips, 0) + coalesce(electric_trips, 0))) AS t
    FROM hour_facts WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') GROUP BY 1, 2
), ranked AS (
    SELECT year_month, row_number() OVER (PARTITION BY year_month ORDER BY t DESC, station_name ASC) AS rank,
           station_name, t
    FROM sums
)
SELECT year_month, CAST(rank AS INTEGER) AS rank, station_name, CAST(t AS BIGINT) AS total_trips
FROM ranked WHERE rank <= 5
