-- Every dimension row marked inactive at the run time.
SELECT officer_code, CAST(officer_type AS SMALLINT) AS officer_type, prefix_name_th, first_name_th, middle_name_th, last_name_th, prefix_name_en, first_name_en, middle_name_en, last_name_en, officer_status_code, officer_status_desc, active_flag, idcard, campus_code, campus_name_th, campus_name_en, faculty_code, faculty_name_th, faculty_name_en, department_code, department_name_th, department_name_en, project_code, project_name_th, project_name_en, nontri_account, advisor_id, created_dt, updated_dt, TIMESTAMPTZ '2026-03-02 01:00:00+00' AS data_updated_dt, 'I' AS record_status FROM personnel_current
