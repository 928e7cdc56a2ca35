-- uses: fuzzy_dedupe, company_qualify
SELECT seq, name, name_key, search_role, title,
    CASE
        WHEN response_id IS NULL THEN 'no_reply'
        WHEN v.passed_lookup IS NULL THEN 'failed'
        ELSE 'judged'
    END AS lookup_status,
    passed_lookup, rejection_reason, employee_count, industry, domain
FROM fuzzy_dedupe LEFT JOIN company_qualify v ON request_key = name_key
