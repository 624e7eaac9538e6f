-- Keys of the dimension and the earliest extract, classified.
WITH s AS (
  SELECT DISTINCT rtrim(officer_code, ' ') AS k FROM hr_extract
  WHERE extract_ts = (SELECT min(extract_ts) FROM hr_extract) AND officer_code IS NOT NULL
), t AS (SELECT rtrim(officer_code, ' ') AS k, record_status FROM personnel_current)
SELECT CASE WHEN length(coalesce(s.k, t.k)) >= 8 THEN coalesce(s.k, t.k)
            ELSE rpad(coalesce(s.k, t.k), 8, ' ') END AS officer_code,
       CASE WHEN s.k IS NOT NULL AND t.k IS NOT NULL THEN 'matched'
            WHEN s.k IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS side,
       t.record_status AS target_status
FROM t FULL OUTER JOIN s ON t.k = s.k
