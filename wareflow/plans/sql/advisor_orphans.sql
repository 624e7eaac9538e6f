-- Advisor links whose code no extract and no dimension row knows.
SELECT officer_code, advisor_id FROM advisor_links a
WHERE officer_code IS NULL OR NOT EXISTS (
  SELECT 1 FROM hr_extract h WHERE rtrim(h.officer_code, ' ') = rtrim(a.officer_code, ' ')
) AND NOT EXISTS (
  SELECT 1 FROM personnel_current p WHERE rtrim(p.officer_code, ' ') = rtrim(a.officer_code, ' ')
)
