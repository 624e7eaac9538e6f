-- Per extract: rows and keys breaking the staging rules.
WITH adv AS (
  SELECT rtrim(officer_code, ' ') AS k, count(*) AS links FROM advisor_links
  WHERE officer_code IS NOT NULL GROUP BY 1
), per AS (
  SELECT extract_ts, rtrim(officer_code, ' ') AS k, count(*) AS n,
         count(*) FILTER (WHERE officer_type NOT BETWEEN -32768 AND 32767) AS bad
  FROM hr_extract GROUP BY 1, 2
), agg AS (
  SELECT p.extract_ts, sum(n) AS rows,
    coalesce(sum(n) FILTER (WHERE p.k IS NULL), 0) AS null_keys,
    coalesce(sum(n) FILTER (WHERE length(p.k) > 8), 0) AS long_keys,
    sum(bad) AS bad_type,
    count(*) FILTER (WHERE p.k IS NOT NULL AND n > 1) AS duplicate_keys,
    count(*) FILTER (WHERE p.k IS NOT NULL AND a.links > 1) AS advisor_fanout
  FROM per p LEFT JOIN adv a ON p.k = a.k GROUP BY 1
)
SELECT extract_ts, CAST(rows AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys,
  CAST(long_keys AS BIGINT) AS long_keys, CAST(bad_type AS BIGINT) AS bad_type,
  duplicate_keys, advisor_fanout,
  null_keys = 0 AND long_keys = 0 AND bad_type = 0 AND duplicate_keys = 0 AND advisor_fanout = 0 AS staged_ok,
  null_keys = 0 AND long_keys = 0 AND bad_type = 0 AS direct_ok
FROM agg
