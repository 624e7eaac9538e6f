-- Latest published counters per endpoint and day.
WITH resp AS (
  SELECT * FROM feed_responses WHERE TRUE
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at) = 1
),
parsed AS (
  SELECT resp.*, CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS jtype
  FROM resp
),
sized AS (SELECT parsed.*, CASE WHEN jtype = 'ARRAY' THEN json_array_length(body) END AS n FROM parsed),
arrays AS (SELECT * FROM sized WHERE jtype = 'ARRAY'),
elems AS (
  SELECT response_id, generate_subscripts(l, 1) - 1 AS pos, unnest(l) AS e
  FROM (SELECT response_id, json_extract(body, '$[*]') AS l FROM arrays WHERE n > 0)
),
checked AS (
  SELECT response_id, pos, e,
    coalesce(json_type(e) = 'OBJECT' AND json_type(e, '$.txn_date') IS NOT NULL AND json_type(e, '$.new_case') IS NOT NULL AND json_type(e, '$.total_case') IS NOT NULL AND json_type(e, '$.new_case_excludeabroad') IS NOT NULL AND json_type(e, '$.total_case_excludeabroad') IS NOT NULL AND json_type(e, '$.new_death') IS NOT NULL AND json_type(e, '$.total_death') IS NOT NULL AND json_type(e, '$.new_recovered') IS NOT NULL AND json_type(e, '$.total_recovered') IS NOT NULL AND json_type(e, '$.update_date') IS NOT NULL
      AND json_type(e, '$.txn_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.txn_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(json_extract_string(e, '$.txn_date') AS DATE) IS NOT NULL
      AND json_type(e, '$.update_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.update_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
      AND (CASE WHEN regexp_matches(json_extract_string(e, '$.update_date'), '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN try_cast(json_extract_string(e, '$.update_date') AS TIMESTAMPTZ) ELSE timezone('Asia/Bangkok', try_cast(json_extract_string(e, '$.update_date') AS TIMESTAMP)) END) IS NOT NULL
      AND (json_type(e, '$.new_case') = 'NULL' OR ((json_type(e, '$.new_case') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.new_case') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.new_case'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.new_case') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.total_case') = 'NULL' OR ((json_type(e, '$.total_case') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.total_case') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.total_case'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.total_case') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.new_case_excludeabroad') = 'NULL' OR ((json_type(e, '$.new_case_excludeabroad') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.new_case_excludeabroad') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.new_case_excludeabroad'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.new_case_excludeabroad') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.total_case_excludeabroad') = 'NULL' OR ((json_type(e, '$.total_case_excludeabroad') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.total_case_excludeabroad') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.total_case_excludeabroad'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.total_case_excludeabroad') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.new_death') = 'NULL' OR ((json_type(e, '$.new_death') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.new_death') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.new_death'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.new_death') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.total_death') = 'NULL' OR ((json_type(e, '$.total_death') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.total_death') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.total_death'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.total_death') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.new_recovered') = 'NULL' OR ((json_type(e, '$.new_recovered') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.new_recovered') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.new_recovered'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.new_recovered') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647))
      AND (json_type(e, '$.total_recovered') = 'NULL' OR ((json_type(e, '$.total_recovered') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (json_type(e, '$.total_recovered') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.total_recovered'), '-?[0-9]+(\.[0-9]+)?'))) AND round(try_cast(json_extract_string(e, '$.total_recovered') AS DECIMAL(38,18))) BETWEEN -2147483648 AND 2147483647)), FALSE) AS rec_ok
  FROM elems
),
per AS (SELECT response_id, bool_and(rec_ok) AS all_ok FROM checked GROUP BY response_id),
assessed AS (
  SELECT s.*, CASE
      WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
      WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
      WHEN jtype IS NULL THEN 'not_json'
      WHEN jtype <> 'ARRAY' THEN 'not_array'
      WHEN n = 0 THEN 'empty'
      WHEN NOT p.all_ok THEN 'bad_record'
      ELSE 'ok' END AS verdict
  FROM sized s LEFT JOIN per p USING (response_id)
),
records AS (
  SELECT j.response_id, j.url, j.fetched_at, c.pos,
    CAST(json_extract_string(e, '$.txn_date') AS DATE) AS txn_date,
    CAST(round(try_cast(json_extract_string(e, '$.new_case') AS DECIMAL(38,18))) AS INTEGER) AS new_case,
    CAST(round(try_cast(json_extract_string(e, '$.total_case') AS DECIMAL(38,18))) AS INTEGER) AS total_case,
    CAST(round(try_cast(json_extract_string(e, '$.new_case_excludeabroad') AS DECIMAL(38,18))) AS INTEGER) AS new_case_excludeabroad,
    CAST(round(try_cast(json_extract_string(e, '$.total_case_excludeabroad') AS DECIMAL(38,18))) AS INTEGER) AS total_case_excludeabroad,
    CAST(round(try_cast(json_extract_string(e, '$.new_death') AS DECIMAL(38,18))) AS INTEGER) AS new_death,
    CAST(round(try_cast(json_extract_string(e, '$.total_death') AS DECIMAL(38,18))) AS INTEGER) AS total_death,
    CAST(round(try_cast(json_extract_string(e, '$.new_recovered') AS DECIMAL(38,18))) AS INTEGER) AS new_recovered,
    CAST(round(try_cast(json_extract_string(e, '$.total_recovered') AS DECIMAL(38,18))) AS INTEGER) AS total_recovered,
    CASE WHEN regexp_matches(json_extract_string(e, '$.update_date'), '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN try_cast(json_extract_string(e, '$.update_date') AS TIMESTAMPTZ) ELSE timezone('Asia/Bangkok', try_cast(json_extract_string(e, '$.update_date') AS TIMESTAMP)) END AS updated_dt
  FROM assessed j JOIN checked c USING (response_id)
  WHERE j.verdict = 'ok'
),
latest AS (
  SELECT url, txn_date, new_case, total_case, new_case_excludeabroad, total_case_excludeabroad, new_death, total_death, new_recovered, total_recovered, updated_dt,
         count(*) OVER (PARTITION BY url, txn_date) AS versions
  FROM records
  QUALIFY row_number() OVER (PARTITION BY url, txn_date
                             ORDER BY updated_dt DESC, fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT * FROM latest
