-- Rows whose required columns are NULL.
SELECT 'hr_extract' AS source_table, row_no AS row_ref, 'officer_code' AS column_name
FROM hr_extract WHERE officer_code IS NULL
UNION ALL
SELECT 'feed_responses', response_id, 'body' FROM feed_responses WHERE body IS NULL
UNION ALL
SELECT 'feed_responses', response_id, 'http_status' FROM feed_responses WHERE http_status IS NULL
