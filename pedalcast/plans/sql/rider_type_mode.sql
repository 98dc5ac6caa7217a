-- Most frequent trimmed, lower-cased rider type among rows that keep every
-- required column; ties to the smallest value.
WITH present AS (
    SELECT lower(nullif(trim(member_casual, ' ' || chr(9)), '')) AS member_casual
    FROM rides
    WHERE nullif(trim(ride_id, ' ' || chr(9)), '') IS NOT NULL
      AND nullif(trim(started_at, ' ' || chr(9)), '') IS NOT NULL
      AND nullif(trim(ended_at, ' ' || chr(9)), '') IS NOT NULL
      AND nullif(trim(start_station_name, ' ' || chr(9)), '') IS NOT NULL
      AND nullif(trim(end_station_name, ' ' || chr(9)), '') IS NOT NULL
)
SELECT member_casual AS mode_value, count(*) AS mode_count
FROM present WHERE member_casual IS NOT NULL
GROUP BY member_casual
ORDER BY mode_count DESC, mode_value
LIMIT 1
