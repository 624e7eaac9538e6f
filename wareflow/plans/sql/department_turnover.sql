WITH staff AS (
  SELECT extract_ts, rtrim(officer_code, ' ') AS k, arg_max(struct_pack(d := department_code), row_no).d AS d
  FROM hr_extract WHERE officer_code IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT extract_ts, lag(extract_ts) OVER (ORDER BY extract_ts) AS previous FROM (SELECT DISTINCT extract_ts FROM hr_extract WHERE officer_code IS NOT NULL)
), pairs AS (
  SELECT coalesce(n.extract_ts, o.extract_ts) AS extract_ts, o.k IS NOT NULL AS before, n.k IS NOT NULL AS now, o.d AS od, n.d AS nd
  FROM (SELECT s.* FROM staff s JOIN runs r USING (extract_ts) WHERE previous IS NOT NULL) n
  FULL JOIN (SELECT r.extract_ts, s.k, s.d FROM staff s JOIN runs r ON s.extract_ts = r.previous) o
    ON n.extract_ts = o.extract_ts AND n.k = o.k
), sides AS (
  SELECT extract_ts, od AS department_code, 1 AS opening, 0 AS joined, (NOT now)::INT AS departed, 0 AS moved_in,
         (now AND od IS DISTINCT FROM nd)::INT AS moved_out, 0 AS closing FROM pairs WHERE before
  UNION ALL
  SELECT extract_ts, nd, 0, (NOT before)::INT, 0, (before AND od IS DISTINCT FROM nd)::INT, 0, 1 FROM pairs WHERE now
)
SELECT extract_ts, department_code, sum(opening)::BIGINT AS opening, sum(joined)::BIGINT AS joined, sum(departed)::BIGINT AS departed,
       sum(moved_in)::BIGINT AS moved_in, sum(moved_out)::BIGINT AS moved_out, sum(closing)::BIGINT AS closing
FROM sides GROUP BY extract_ts, department_code
