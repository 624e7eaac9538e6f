-- One counter-table row per day: latest updated_dt, ties to the greater id.
SELECT * FROM daily_case_stat
QUALIFY row_number() OVER (PARTITION BY txn_date ORDER BY updated_dt DESC, id DESC) = 1
