-- uses: enrichment_queue, company_qualify
SELECT company_id, name, request_key,
    CASE
        WHEN response_id IS NULL THEN 'no_reply'
        WHEN v.passed_lookup IS NULL THEN 'failed'
        ELSE 'judged'
    END AS lookup_status,
    passed_lookup, rejection_reason, employee_count, industry, domain
FROM enrichment_queue LEFT JOIN company_qualify v USING (request_key)
