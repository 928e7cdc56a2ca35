-- uses: company_qualify
SELECT id,
    CASE
        WHEN response_id IS NULL THEN 'no_reply'
        WHEN v.passed_lookup IS NULL THEN 'failed'
        ELSE 'judged'
    END AS lookup_status,
    if(v.passed_lookup IS NULL, c.passed_lookup, v.passed_lookup) AS passed_lookup,
    if(v.passed_lookup IS NULL, c.rejection_reason, v.rejection_reason) AS rejection_reason,
    if(v.passed_lookup IS NULL, c.employee_count, v.employee_count) AS employee_count,
    if(v.passed_lookup IS NULL, c.industry, v.industry) AS industry,
    coalesce(v.domain, c.domain) AS domain,
    if(v.passed_lookup IS NULL, c.last_looked_up_at, TIMESTAMPTZ '2025-06-09 00:00:00+00')
        AS last_looked_up_at
FROM companies c LEFT JOIN company_qualify v ON request_key = normalized_key
WHERE c.passed_lookup IS NULL
