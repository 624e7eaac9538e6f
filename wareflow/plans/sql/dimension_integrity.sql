-- Dimension rows breaking a status, audit-time order or key-form rule.
SELECT officer_code, 'status' AS rule FROM personnel_current
  WHERE record_status IS NULL OR record_status NOT IN ('A', 'I')
UNION ALL SELECT officer_code, 'time_order' FROM personnel_current
  WHERE NOT coalesce(created_dt <= updated_dt AND updated_dt <= data_updated_dt, FALSE)
UNION ALL SELECT officer_code, 'key_form' FROM personnel_current
  WHERE length(officer_code) <> 8 OR rtrim(officer_code, ' ') = ''
