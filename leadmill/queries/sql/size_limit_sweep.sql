-- uses: parse_enrichment, company_qualify
SELECT max_employees,
    CASE
        WHEN status <> 'ok' THEN 'failed'
        WHEN employee_count IS NULL THEN 'size_unknown'
        WHEN employee_count > max_employees THEN 'too_large'
        WHEN is_staffing THEN 'staffing'
        WHEN is_nonprofit THEN 'nonprofit'
        WHEN is_educational THEN 'educational'
        WHEN is_job_platform THEN 'job_platform'
        ELSE 'passed'
    END AS outcome,
    count(*) AS company_count,
    count(*) / (SELECT count(*) FROM company_qualify) AS company_share
FROM parse_enrichment, unnest([10, 25, 50, 100, 250]) AS limits(max_employees)
WHERE response_id IN (SELECT response_id FROM company_qualify)
GROUP BY 1, 2
