-- Ride ids delivered in two or more rows: copies, distinct files and
-- distinct versions of the thirteen ride columns.
WITH versions AS (
    SELECT ride_id, count(*) AS n
    FROM rides WHERE ride_id IS NOT NULL
    GROUP BY ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
             end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
)
SELECT v.ride_id, v.copies, f.files, v.versions
FROM (SELECT ride_id, sum(n) AS copies, count(*) AS versions FROM versions GROUP BY ride_id) v
JOIN (SELECT ride_id, count(DISTINCT source_file) AS files FROM rides WHERE ride_id IS NOT NULL GROUP BY ride_id) f
  USING (ride_id)
WHERE v.copies >= 2
