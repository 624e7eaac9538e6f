-- Per-run counts of the staged replay, in closed form: the keys before run i are the
-- dimension's keys and those of earlier applied runs; a key is active before run i when it was in
-- the last applied run before i (or, with none, by its stored status).
WITH runs AS (
  SELECT extract_ts AS ts, row_number() OVER (ORDER BY extract_ts) AS i
  FROM (SELECT DISTINCT extract_ts FROM hr_extract)
),
ex AS (SELECT h.*, r.i, rtrim(h.officer_code, ' ') AS k FROM hr_extract h JOIN runs r ON h.extract_ts = r.ts),
links AS (
  SELECT rtrim(officer_code, ' ') AS k, count(*) AS n, max(advisor_id) AS advisor_id
  FROM advisor_links WHERE officer_code IS NOT NULL GROUP BY 1
),
per_key AS (SELECT i, k, count(*) AS n FROM ex GROUP BY i, k),
failed AS (
  SELECT r.i, EXISTS (SELECT 1 FROM ex WHERE ex.i = r.i AND (ex.k IS NULL OR length(ex.k) > 8
                      OR ex.officer_type NOT BETWEEN -32768 AND 32767))
      OR EXISTS (SELECT 1 FROM per_key p LEFT JOIN links l ON p.k = l.k
                 WHERE p.i = r.i AND p.k IS NOT NULL AND (p.n > 1 OR l.n > 1)) AS failed
  FROM runs r
),
applied AS (SELECT r.i, r.ts FROM runs r JOIN failed f USING (i) WHERE NOT f.failed),
src AS (
  SELECT e.i, e.k, e.officer_type, e.prefix_name_th, e.first_name_th, e.middle_name_th, e.last_name_th, e.prefix_name_en, e.first_name_en, e.middle_name_en, e.last_name_en, e.officer_status_code, e.officer_status_desc, e.active_flag, e.idcard, CASE e.campus_code WHEN 'Z' THEN 'S' WHEN 'S' THEN 'C' ELSE e.campus_code END AS campus_code, e.campus_name_th, e.campus_name_en, e.faculty_code, e.faculty_name_th, e.faculty_name_en, e.department_code, e.department_name_th, e.department_name_en, e.project_code, e.project_name_th, e.project_name_en, e.nontri_account, l.advisor_id
  FROM ex e JOIN applied a ON e.i = a.i LEFT JOIN links l ON l.k = e.k
),
tgt AS (SELECT rtrim(officer_code, ' ') AS k, * FROM personnel_current),
sk AS (SELECT DISTINCT i, k FROM src),
allruns AS (
  SELECT r.i, r.ts, NOT f.failed AS applied,
         (SELECT max(a.i) FROM applied a WHERE a.i < r.i) AS p
  FROM runs r JOIN failed f USING (i)
),
kb AS (
  SELECT DISTINCT r.i, x.k
  FROM allruns r JOIN (SELECT k, 0 AS i0 FROM tgt UNION ALL SELECT k, i AS i0 FROM sk) x ON x.i0 < r.i
),
kbs AS (
  SELECT kb.i, kb.k, CASE WHEN r.p IS NULL THEN t.record_status
                          WHEN ps.k IS NOT NULL THEN 'A' ELSE 'I' END AS st
  FROM kb JOIN allruns r ON r.i = kb.i
  LEFT JOIN tgt t ON t.k = kb.k
  LEFT JOIN sk ps ON ps.i = r.p AND ps.k = kb.k
),
counts AS (
  SELECT r.i, r.ts, r.applied,
    (SELECT count(*) FROM sk WHERE sk.i = r.i
       AND NOT EXISTS (SELECT 1 FROM kbs WHERE kbs.i = r.i AND kbs.k = sk.k)) AS inserted,
    (SELECT count(*) FROM sk JOIN kbs ON kbs.i = sk.i AND kbs.k = sk.k WHERE sk.i = r.i) AS updated,
    (SELECT count(*) FROM sk JOIN kbs ON kbs.i = sk.i AND kbs.k = sk.k
       WHERE sk.i = r.i AND kbs.st = 'I') AS reactivated,
    (SELECT count(*) FROM kbs WHERE kbs.i = r.i AND kbs.st = 'A'
       AND NOT EXISTS (SELECT 1 FROM sk WHERE sk.i = r.i AND sk.k = kbs.k)) AS deactivated,
    (SELECT count(*) FROM kbs WHERE kbs.i = r.i) AS before_rows,
    (SELECT count(*) FROM kbs WHERE kbs.i = r.i AND kbs.st = 'I') AS before_inactive,
    (SELECT count(*) FROM sk WHERE sk.i = r.i) AS present
  FROM allruns r
)
SELECT ts AS extract_ts, applied,
  CAST(CASE WHEN applied THEN inserted ELSE 0 END AS BIGINT) AS inserted,
  CAST(CASE WHEN applied THEN updated ELSE 0 END AS BIGINT) AS updated,
  CAST(CASE WHEN applied THEN reactivated ELSE 0 END AS BIGINT) AS reactivated,
  CAST(CASE WHEN applied THEN deactivated ELSE 0 END AS BIGINT) AS deactivated,
  CAST(CASE WHEN applied THEN before_rows + inserted - present ELSE before_inactive END AS BIGINT) AS inactive_after,
  CAST(CASE WHEN applied THEN before_rows + inserted ELSE before_rows END AS BIGINT) AS rows_after
FROM counts
