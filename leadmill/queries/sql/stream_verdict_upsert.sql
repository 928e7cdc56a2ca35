-- uses: reply_verdicts
SELECT id,
    if(v.passed_lookup IS NULL, c.passed_lookup, v.passed_lookup) AS passed_lookup,
    if(v.passed_lookup IS NULL, c.rejection_reason, v.rejection_reason) AS rejection_reason,
    if(v.passed_lookup IS NULL, c.employee_count, v.employee_count) AS employee_count,
    if(v.passed_lookup IS NULL, c.industry, v.industry) AS industry,
    coalesce(v.domain, c.domain) AS domain,
    if(v.passed_lookup IS NULL, c.last_looked_up_at, received_at)
        AS last_looked_up_at
FROM companies c
LEFT JOIN (
    SELECT * REPLACE (last_value(domain IGNORE NULLS) OVER by_time AS domain)
    FROM reply_verdicts
    WHERE passed_lookup IS NOT NULL
    WINDOW by_time AS (PARTITION BY request_key ORDER BY received_at, response_id)
    QUALIFY lead(response_id) OVER by_time IS NULL) v ON request_key = normalized_key
WHERE c.passed_lookup IS NULL
