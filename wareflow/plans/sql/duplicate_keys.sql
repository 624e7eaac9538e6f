-- Keys on two or more rows, per extract and in the advisor links.
SELECT strftime(timezone('UTC', extract_ts), '%Y-%m-%d %H:%M:%S') AS scope,
       rtrim(officer_code, ' ') AS officer_code, count(*) AS n
FROM hr_extract WHERE officer_code IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'advisor_links', rtrim(officer_code, ' '), count(*)
FROM advisor_links WHERE officer_code IS NOT NULL
GROUP BY 2 HAVING count(*) > 1
