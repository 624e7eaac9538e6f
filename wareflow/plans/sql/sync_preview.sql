-- Dry run of the staged sync of the earliest extract: checks and key counts.
WITH run AS (SELECT min(extract_ts) AS ts FROM hr_extract),
ex AS (SELECT * FROM hr_extract WHERE extract_ts = (SELECT ts FROM run)),
adv AS (SELECT rtrim(officer_code, ' ') AS k, advisor_id FROM advisor_links WHERE officer_code IS NOT NULL),
src AS (
  SELECT rtrim(e.officer_code, ' ') AS k, e.officer_type, e.prefix_name_th, e.first_name_th, e.middle_name_th, e.last_name_th, e.prefix_name_en, e.first_name_en, e.middle_name_en, e.last_name_en, e.officer_status_code, e.officer_status_desc, e.active_flag, e.idcard, CASE e.campus_code WHEN 'Z' THEN 'S' WHEN 'S' THEN 'C' ELSE e.campus_code END AS campus_code, e.campus_name_th, e.campus_name_en, e.faculty_code, e.faculty_name_th, e.faculty_name_en, e.department_code, e.department_name_th, e.department_name_en, e.project_code, e.project_name_th, e.project_name_en, e.nontri_account, a.advisor_id
  FROM ex e LEFT JOIN adv a ON rtrim(e.officer_code, ' ') = a.k
),
bad AS (
  SELECT (SELECT count(*) FROM src WHERE k IS NULL OR length(k) > 8
            OR officer_type NOT BETWEEN -32768 AND 32767)
       + (SELECT count(*) FROM (SELECT k FROM src WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1)) AS n
),
chk AS (
  SELECT count(*) FILTER (WHERE k IS NULL) AS null_keys,
         count(*) FILTER (WHERE length(k) > 8) AS long_keys,
         count(*) FILTER (WHERE officer_type NOT BETWEEN -32768 AND 32767) AS bad_type
  FROM src
),
dup AS (
  SELECT count(*) FILTER (WHERE n > 1) AS duplicate_keys FROM (
    SELECT rtrim(officer_code, ' ') AS k, count(*) AS n FROM ex
    WHERE officer_code IS NOT NULL GROUP BY 1)
),
fan AS (
  SELECT count(*) AS advisor_fanout FROM (
    SELECT DISTINCT rtrim(e.officer_code, ' ') AS k FROM ex e
    JOIN (SELECT k FROM adv GROUP BY k HAVING count(*) > 1) a ON rtrim(e.officer_code, ' ') = a.k)
),
ok AS (SELECT (SELECT n FROM bad) = 0 AS applied),
tgt AS (SELECT rtrim(officer_code, ' ') AS k, record_status FROM personnel_current),
j AS (SELECT t.k AS tk, t.record_status, s.k AS sk FROM tgt t FULL OUTER JOIN (SELECT DISTINCT k FROM src) s ON t.k = s.k)
SELECT (SELECT ts FROM run) AS run_ts, (SELECT applied FROM ok) AS applied,
  (SELECT null_keys FROM chk) AS null_keys, (SELECT long_keys FROM chk) AS long_keys,
  (SELECT bad_type FROM chk) AS bad_type, (SELECT duplicate_keys FROM dup) AS duplicate_keys,
  (SELECT advisor_fanout FROM fan) AS advisor_fanout,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) FILTER (WHERE sk IS NOT NULL AND tk IS NULL) ELSE 0 END AS inserted,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) FILTER (WHERE sk IS NOT NULL AND tk IS NOT NULL) ELSE 0 END AS updated,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) FILTER (WHERE sk IS NOT NULL AND record_status = 'I') ELSE 0 END AS reactivated,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) FILTER (WHERE sk IS NULL AND record_status = 'A') ELSE 0 END AS deactivated,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) FILTER (WHERE sk IS NULL)
       ELSE count(*) FILTER (WHERE tk IS NOT NULL AND record_status = 'I') END AS inactive_after,
  CASE WHEN (SELECT applied FROM ok) THEN count(*) ELSE count(*) FILTER (WHERE tk IS NOT NULL) END AS rows_after
FROM j
