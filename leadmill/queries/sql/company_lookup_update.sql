-- uses: company_qualify, reply_verdicts
SELECT c.* REPLACE (
    if(v.passed_lookup IS NULL, c.passed_lookup, v.passed_lookup) AS passed_lookup,
    if(v.passed_lookup IS NULL, c.rejection_reason, v.rejection_reason) AS rejection_reason,
    if(v.passed_lookup IS NULL, c.employee_count, v.employee_count) AS employee_count,
    if(v.passed_lookup IS NULL, c.industry, v.industry) AS industry,
    coalesce(v.domain, c.domain) AS domain,
    if(v.passed_lookup IS NULL, c.last_looked_up_at, received_at)
        AS last_looked_up_at)
FROM companies c
LEFT JOIN (FROM reply_verdicts SEMI JOIN company_qualify USING (response_id)) v
    ON request_key = normalized_key AND coalesce(received_at > c.last_looked_up_at, true)
