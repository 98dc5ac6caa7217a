-- Each ride_id's most recently delivered version across rides and fixes:
-- latest file_modified_at, then the least by the ride columns and source_file.
WITH candidates AS (
    SELECT * FROM rides WHERE ride_id IS NOT NULL
    UNION ALL
    SELECT * FROM ride_fixes WHERE ride_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ride_id
        ORDER BY file_modified_at DESC NULLS LAST,
                 rideable_type NULLS LAST, started_at NULLS LAST, ended_at NULLS LAST,
                 start_station_name NULLS LAST, start_station_id NULLS LAST,
                 end_station_name NULLS LAST, end_station_id NULLS LAST,
                 start_lat NULLS LAST, start_lng NULLS LAST, end_lat NULLS LAST,
                 end_lng NULLS LAST, member_casual NULLS LAST, source_file NULLS LAST) AS rn
    FROM candidates
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
