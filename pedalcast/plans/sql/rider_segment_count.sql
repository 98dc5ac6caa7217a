-- Number of distinct rider types after trimming and lower-casing (null as empty text).
SELECT CAST(count(DISTINCT lower(coalesce(regexp_replace(member_casual, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''))) AS BIGINT) AS rider_segments FROM hour_facts
