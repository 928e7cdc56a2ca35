-- uses: company_resolution, blank_to_null
SELECT * FROM jobs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM jobs) + row_number() OVER (ORDER BY seq), company_id,
    title, job_url, location, site, search_role, TIMESTAMPTZ '2025-06-09 00:00:00+00'
FROM company_resolution JOIN blank_to_null USING (seq)
