-- uses: parse_enrichment, reply_statuses
-- The verdict of every single reply.
WITH judged AS (
    SELECT *,
        CASE
            WHEN status <> 'ok' THEN NULL
            WHEN employee_count IS NULL THEN 'size_unknown'
            WHEN employee_count > 50 THEN 'too_large'
            WHEN is_staffing THEN 'staffing'
            WHEN is_nonprofit THEN 'nonprofit'
            WHEN is_educational THEN 'educational'
            WHEN is_job_platform THEN 'job_platform'
        END AS rejection_reason,
        lower(regexp_replace(domain, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g'))
            AS host
    FROM parse_enrichment
    JOIN (SELECT response_id, received_at FROM reply_statuses) USING (response_id))
SELECT request_key, response_id, received_at,
    CASE WHEN rejection_reason IS NOT NULL THEN 'no' WHEN status = 'ok' THEN 'yes' END
        AS passed_lookup,
    rejection_reason, try_cast(employee_count AS INT) AS employee_count,
    nullif(industry, '') AS industry,
    CASE WHEN host LIKE '%.%' AND host NOT LIKE '% %' AND NOT EXISTS (
            FROM blocked_domains b WHERE host = b.domain OR ends_with(host, '.' || b.domain))
        THEN host END AS domain
FROM judged
