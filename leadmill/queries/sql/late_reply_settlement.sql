-- uses: company_resolution, enrichment_queue, company_qualify
WITH registry AS (
    SELECT * FROM companies
    UNION ALL BY NAME
    SELECT company_id AS id, name_key AS normalized_key FROM company_resolution WHERE status = 'new'),
judged AS (SELECT request_key FROM company_qualify WHERE passed_lookup IS NOT NULL),
asked AS (
    SELECT c.*,
        CASE
            WHEN q.request_key IS NULL THEN normalized_key
            WHEN q.request_key NOT IN (FROM judged) AND normalized_key IN (FROM judged) THEN normalized_key
            ELSE q.request_key
        END AS request_key
    FROM registry c LEFT JOIN enrichment_queue q ON company_id = id
    WHERE company_id IS NOT NULL OR passed_lookup IS NULL)
SELECT id, normalized_key, request_key,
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
    if(v.passed_lookup IS NULL, c.last_looked_up_at, TIMESTAMPTZ '2025-06-10 00:00:00+00')
        AS last_looked_up_at
FROM asked c LEFT JOIN company_qualify v USING (request_key)
