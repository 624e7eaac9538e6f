-- Staff codes with two or more advisor links.
SELECT rtrim(officer_code, ' ') AS officer_code, count(*) AS n_links,
       count(DISTINCT advisor_id) AS n_advisors
FROM advisor_links WHERE officer_code IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
