WITH rows_once AS (
  SELECT DISTINCT ON (extract_ts, row_no) * REPLACE (rtrim(officer_code, ' ') AS officer_code, officer_type::VARCHAR AS officer_type)
  FROM hr_extract
), cells AS (
  FROM (SELECT * EXCLUDE (row_no) FROM rows_once)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (extract_ts))))
), runs AS (
  SELECT extract_ts, lag(extract_ts) OVER (ORDER BY extract_ts) AS previous FROM (SELECT DISTINCT extract_ts FROM hr_extract)
), held AS (SELECT DISTINCT extract_ts, column_name, v FROM cells WHERE v IS NOT NULL),
came AS (
  SELECT h.extract_ts, h.column_name, count(*) AS n
  FROM held h JOIN runs r USING (extract_ts)
  WHERE NOT EXISTS (SELECT 1 FROM held p WHERE p.extract_ts = r.previous AND p.column_name = h.column_name AND p.v = h.v)
  GROUP BY ALL
), went AS (
  SELECT r.extract_ts, p.column_name, count(*) AS n
  FROM held p JOIN runs r ON p.extract_ts = r.previous
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.extract_ts = r.extract_ts AND h.column_name = p.column_name AND h.v = p.v)
  GROUP BY ALL
)
SELECT c.extract_ts, c.column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
       CASE WHEN any_value(r.previous) IS NOT NULL THEN coalesce(any_value(came.n), 0) END AS new_values,
       CASE WHEN any_value(r.previous) IS NOT NULL THEN coalesce(any_value(went.n), 0) END AS gone_values
FROM cells c JOIN runs r USING (extract_ts)
LEFT JOIN came USING (extract_ts, column_name) LEFT JOIN went USING (extract_ts, column_name)
GROUP BY c.extract_ts, c.column_name
