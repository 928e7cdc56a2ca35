SELECT search_role, company_id,
    row_number() OVER (
        PARTITION BY search_role ORDER BY adverts DESC, last_seen_at DESC, company_id
    )::INT AS hiring_rank,
    name, employee_count, adverts, last_seen_at
FROM (
    SELECT search_role, company_id, name, employee_count, count(DISTINCT url) AS adverts,
        max(run_timestamp) AS last_seen_at
    FROM jobs JOIN companies c ON c.id = company_id
    WHERE run_timestamp > TIMESTAMPTZ '2025-03-11 00:00:00+00'
        AND run_timestamp <= TIMESTAMPTZ '2025-06-09 00:00:00+00'
        AND search_role IS NOT NULL AND url <> '' AND passed_lookup = 'yes'
    GROUP BY ALL)
QUALIFY hiring_rank <= 100
