-- Login names shared by different staff in the latest extract.
WITH p AS (
  SELECT DISTINCT lower(regexp_replace(nontri_account, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS account,
         rtrim(officer_code, ' ') AS k
  FROM hr_extract
  WHERE extract_ts = (SELECT max(extract_ts) FROM hr_extract)
    AND officer_code IS NOT NULL AND nontri_account IS NOT NULL
)
SELECT account, count(*) AS n_keys FROM p GROUP BY 1 HAVING count(*) >= 2
