-- uses: company_name_clean
WITH found AS (
    SELECT *, count(*) OVER (PARTITION BY search_role, site) AS employers
    FROM (SELECT DISTINCT search_role, coalesce(site, '') AS site, name_key FROM company_name_clean))
SELECT a.search_role AS role_a, a.site AS site_a, b.search_role AS role_b, b.site AS site_b,
    a.employers AS employers_a, b.employers AS employers_b, count(*) AS shared,
    count(*) / (a.employers + b.employers - count(*)) AS jaccard
FROM found a JOIN found b USING (name_key)
WHERE (a.search_role, a.site) < (b.search_role, b.site)
GROUP BY 1, 2, 3, 4, 5, 6
