WITH cells AS (
  SELECT 'old' AS side, k, name, v
  FROM (SELECT rtrim(officer_code, ' ') AS k, * EXCLUDE (officer_code, created_dt, updated_dt, data_updated_dt)
               REPLACE (officer_type::VARCHAR AS officer_type) FROM personnel_current)
  UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (k))))
  UNION ALL
  SELECT 'new' AS side, k, name, v
  FROM (SELECT rtrim(officer_code, ' ') AS k, * EXCLUDE (officer_code, created_dt, updated_dt, data_updated_dt)
               REPLACE (officer_type::VARCHAR AS officer_type) FROM {sync_replay_staged})
  UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS(* EXCLUDE (k))))
)
SELECT rpad(k, greatest(8, length(k))::INT, ' ') AS officer_code,
       CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'changed' END AS change,
       name AS column_name, o.v AS old_value, n.v AS new_value
FROM (SELECT * FROM cells WHERE side = 'old') o FULL JOIN (SELECT * FROM cells WHERE side = 'new') n USING (k, name)
WHERE o.v IS DISTINCT FROM n.v
