-- Audit columns of a new dimension row, stamped with the run time.
WITH run AS (SELECT min(extract_ts) AS ts FROM hr_extract)
SELECT row_no, CAST(NULL AS VARCHAR) AS advisor_id,
       (SELECT ts FROM run) AS created_dt, (SELECT ts FROM run) AS updated_dt,
       (SELECT ts FROM run) AS data_updated_dt, 'A' AS record_status
FROM hr_extract WHERE extract_ts = (SELECT ts FROM run)
