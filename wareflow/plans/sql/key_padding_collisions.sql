-- Trimmed codes stored in two or more spellings across the three tables.
WITH v AS (
  SELECT officer_code FROM hr_extract UNION SELECT officer_code FROM advisor_links
  UNION SELECT officer_code FROM personnel_current
)
SELECT rtrim(officer_code, ' ') AS officer_code, list_sort(list(officer_code)) AS spellings
FROM v WHERE officer_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
