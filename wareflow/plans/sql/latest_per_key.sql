-- Last row per trimmed key within each extract.
SELECT extract_ts, row_no, officer_code, officer_type, prefix_name_th, first_name_th, middle_name_th, last_name_th, prefix_name_en, first_name_en, middle_name_en, last_name_en, officer_status_code, officer_status_desc, active_flag, idcard, campus_code, campus_name_th, campus_name_en, faculty_code, faculty_name_th, faculty_name_en, department_code, department_name_th, department_name_en, project_code, project_name_th, project_name_en, nontri_account
FROM hr_extract WHERE officer_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_ts, rtrim(officer_code, ' ') ORDER BY row_no DESC) = 1
