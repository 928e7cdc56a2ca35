-- uses: company_resolution, enrichment_join
SELECT c.* REPLACE (
    if(v.passed_lookup IS NULL, c.passed_lookup, v.passed_lookup) AS passed_lookup,
    if(v.passed_lookup IS NULL, c.rejection_reason, v.rejection_reason) AS rejection_reason,
    if(v.passed_lookup IS NULL, c.employee_count, v.employee_count) AS employee_count,
    if(v.passed_lookup IS NULL, c.industry, v.industry) AS industry,
    coalesce(v.domain, c.domain) AS domain,
    if(v.passed_lookup IS NULL, c.last_looked_up_at, TIMESTAMPTZ '2025-06-09 00:00:00+00')
        AS last_looked_up_at)
FROM (
    SELECT * FROM companies
    UNION ALL BY NAME
    SELECT company_id AS id, name, name_key AS normalized_key,
        TIMESTAMPTZ '2025-06-09 00:00:00+00' AS first_seen_at
    FROM company_resolution
    WHERE status = 'new') c
LEFT JOIN enrichment_join v ON company_id = id
