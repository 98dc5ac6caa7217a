-- Per valid directed route: all trips, member trips, casual trips and the
-- member and casual shares of the route's trips (rider types folded).
WITH rows AS (
    SELECT start_station_name, end_station_name,
           lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS rider,
           (coalesce(classic_trips, 0) + coalesce(electric_trips, 0)) AS d
    FROM hour_facts
    WHERE (start_station_name IS NOT NULL AND regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(start_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown') AND (end_station_name IS NOT NULL AND regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> '' AND lower(regexp_replace(end_station_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> 'unknown')
), sums AS (
    SELECT start_station_name, end_station_name, sum(d) AS t,
           sum(CASE WHEN rider = 'member' THEN d ELSE 0 END) AS m,
           sum(CASE WHEN rider = 'casual' THEN d ELSE 0 END) AS c
    FROM rows
    GROUP BY 1, 2
)
SELECT start_station_name, end_station_name,
       CAST(t AS BIGINT) AS total_trips, CAST(m AS BIGINT) AS member_trips, CAST(c AS BIGINT) AS casual_trips,
       CASE WHEN t = 0 THEN 0.0 ELSE CAST(m AS DOUBLE) / CAST(t AS DOUBLE) END AS member_share,
       CASE WHEN t = 0 THEN 0.0 ELSE CAST(c AS DOUBLE) / CAST(t AS DOUBLE) END AS casual_share
FROM sums
