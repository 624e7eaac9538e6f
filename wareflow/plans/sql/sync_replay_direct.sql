-- Final dimension after the direct sync of every extract, in closed form (see sync_replay_staged).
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
                      OR ex.officer_type NOT BETWEEN -32768 AND 32767)) AS failed
  FROM runs r
),
applied AS (SELECT r.i, r.ts FROM runs r JOIN failed f USING (i) WHERE NOT f.failed),
src AS (
  SELECT e.i, e.k, e.officer_type, e.prefix_name_th, e.first_name_th, e.middle_name_th, e.last_name_th, e.prefix_name_en, e.first_name_en, e.middle_name_en, e.last_name_en, e.officer_status_code, e.officer_status_desc, e.active_flag, e.idcard, e.campus_code, e.campus_name_th, e.campus_name_en, e.faculty_code, e.faculty_name_th, e.faculty_name_en, e.department_code, e.department_name_th, e.department_name_en, e.project_code, e.project_name_th, e.project_name_en, e.nontri_account, CAST(NULL AS VARCHAR) AS advisor_id
  FROM ex e JOIN applied a ON e.i = a.i
  QUALIFY row_number() OVER (PARTITION BY e.i, e.k ORDER BY e.row_no DESC) = 1
),
tgt AS (SELECT rtrim(officer_code, ' ') AS k, * FROM personnel_current),
seen AS (SELECT k, min(i) AS fi, max(i) AS mi FROM src GROUP BY k),
last_src AS (SELECT s.* FROM src s JOIN seen USING (k) WHERE s.i = seen.mi),
la AS (SELECT max(i) AS li, max(ts) AS lts FROM applied),
final AS (
  SELECT coalesce(s.k, t.k) AS k,
    CAST(CASE WHEN s.k IS NOT NULL THEN s.officer_type ELSE t.officer_type END AS SMALLINT) AS officer_type,
    CASE WHEN s.k IS NOT NULL THEN s.prefix_name_th ELSE t.prefix_name_th END AS prefix_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.first_name_th ELSE t.first_name_th END AS first_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.middle_name_th ELSE t.middle_name_th END AS middle_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.last_name_th ELSE t.last_name_th END AS last_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.prefix_name_en ELSE t.prefix_name_en END AS prefix_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.first_name_en ELSE t.first_name_en END AS first_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.middle_name_en ELSE t.middle_name_en END AS middle_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.last_name_en ELSE t.last_name_en END AS last_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.officer_status_code ELSE t.officer_status_code END AS officer_status_code,
    CASE WHEN s.k IS NOT NULL THEN s.officer_status_desc ELSE t.officer_status_desc END AS officer_status_desc,
    CASE WHEN s.k IS NOT NULL THEN s.active_flag ELSE t.active_flag END AS active_flag,
    CASE WHEN s.k IS NOT NULL THEN s.idcard ELSE t.idcard END AS idcard,
    CASE WHEN s.k IS NOT NULL THEN s.campus_code ELSE t.campus_code END AS campus_code,
    CASE WHEN s.k IS NOT NULL THEN s.campus_name_th ELSE t.campus_name_th END AS campus_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.campus_name_en ELSE t.campus_name_en END AS campus_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_code ELSE t.faculty_code END AS faculty_code,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_name_th ELSE t.faculty_name_th END AS faculty_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.faculty_name_en ELSE t.faculty_name_en END AS faculty_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.department_code ELSE t.department_code END AS department_code,
    CASE WHEN s.k IS NOT NULL THEN s.department_name_th ELSE t.department_name_th END AS department_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.department_name_en ELSE t.department_name_en END AS department_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.project_code ELSE t.project_code END AS project_code,
    CASE WHEN s.k IS NOT NULL THEN s.project_name_th ELSE t.project_name_th END AS project_name_th,
    CASE WHEN s.k IS NOT NULL THEN s.project_name_en ELSE t.project_name_en END AS project_name_en,
    CASE WHEN s.k IS NOT NULL THEN s.nontri_account ELSE t.nontri_account END AS nontri_account,
    t.advisor_id AS advisor_id,
    CASE WHEN t.k IS NOT NULL THEN t.created_dt
         ELSE (SELECT ts FROM runs WHERE runs.i = seen.fi) END AS created_dt,
    CASE WHEN s.k IS NOT NULL THEN (SELECT ts FROM runs WHERE runs.i = seen.mi)
         ELSE t.updated_dt END AS updated_dt,
    CASE WHEN (SELECT li FROM la) IS NOT NULL THEN (SELECT lts FROM la)
         ELSE t.data_updated_dt END AS data_updated_dt,
    CASE WHEN (SELECT li FROM la) IS NULL THEN t.record_status
         WHEN s.k IS NOT NULL AND seen.mi = (SELECT li FROM la) THEN 'A' ELSE 'I' END AS record_status
  FROM tgt t FULL OUTER JOIN last_src s ON t.k = s.k
  LEFT JOIN seen ON seen.k = coalesce(s.k, t.k)
)
SELECT CASE WHEN length(k) >= 8 THEN k ELSE rpad(k, 8, ' ') END AS officer_code,
  officer_type, prefix_name_th, first_name_th, middle_name_th, last_name_th, prefix_name_en, first_name_en, middle_name_en, last_name_en, officer_status_code, officer_status_desc, active_flag, idcard, campus_code, campus_name_th, campus_name_en, faculty_code, faculty_name_th, faculty_name_en, department_code, department_name_th, department_name_en, project_code, project_name_th, project_name_en, nontri_account, advisor_id, created_dt, updated_dt, data_updated_dt, record_status
FROM final
