WITH staff AS (SELECT * FROM {sync_staged} WHERE record_status = 'A'),
units AS (
SELECT 'campus' AS level, campus_code AS code, campus_name_th AS th, campus_name_en AS en FROM staff
  UNION ALL SELECT 'faculty' AS level, faculty_code AS code, faculty_name_th AS th, faculty_name_en AS en FROM staff
  UNION ALL SELECT 'department' AS level, department_code AS code, department_name_th AS th, department_name_en AS en FROM staff
  UNION ALL SELECT 'project' AS level, project_code AS code, project_name_th AS th, project_name_en AS en FROM staff
),
th AS (SELECT level, code, name, row_number() OVER (PARTITION BY level, code ORDER BY n DESC, name) AS i
       FROM (SELECT level, code, th AS name, count(*) AS n FROM units WHERE th IS NOT NULL GROUP BY 1, 2, 3)),
en AS (SELECT level, code, name, row_number() OVER (PARTITION BY level, code ORDER BY n DESC, name) AS i
       FROM (SELECT level, code, en AS name, count(*) AS n FROM units WHERE en IS NOT NULL GROUP BY 1, 2, 3))
SELECT u.level, u.code, any_value(th.name) AS name_th, any_value(en.name) AS name_en,
       count(DISTINCT u.th) AS names_th, count(DISTINCT u.en) AS names_en, count(*) AS staff
FROM units u
LEFT JOIN th ON th.level = u.level AND th.code = u.code AND th.i = 1
LEFT JOIN en ON en.level = u.level AND en.code = u.code AND en.i = 1
WHERE u.code IS NOT NULL GROUP BY u.level, u.code
