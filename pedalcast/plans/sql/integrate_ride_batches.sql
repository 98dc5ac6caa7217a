-- Rows per monthly batch (the six digits after 'tripdata_' in the file name,
-- as YYYY-MM) and a 'total' row, reconciled against the integrated count.
WITH batches AS (
    SELECT substr(m, 1, 4) || '-' || substr(m, 5, 2) AS batch, count(*) AS batch_rows
    FROM (SELECT regexp_extract(source_file, 'tripdata_(\d{6})', 1) AS m FROM rides)
    GROUP BY batch
),
totals AS (
    SELECT (SELECT sum(batch_rows) FROM batches) AS expected_total, (SELECT count(*) FROM rides) AS actual_total
)
SELECT batch, batch_rows, expected_total, actual_total, actual_total - expected_total AS difference
FROM batches, totals
UNION ALL
SELECT 'total', actual_total, expected_total, actual_total, actual_total - expected_total FROM totals
