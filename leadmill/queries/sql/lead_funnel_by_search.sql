WITH credited AS (
    SELECT coalesce(j.search_role, '') AS role_found, coalesce(j.source, '') AS source_found,
        passed_lookup = 'yes' AS is_passed,
        is_passed AND contacts_discovered_at IS NOT NULL AS is_searched,
        c.id IN (SELECT company_id FROM contacts WHERE email_status = 'ok') AS has_contact,
        c.id IN (SELECT company_id FROM contacts WHERE email_status = 'ok' AND synced_at IS NOT NULL)
            AS has_synced
    FROM companies c
    LEFT JOIN (
        FROM jobs QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY run_timestamp, id) = 1
    ) j ON j.company_id = c.id)
SELECT ['search', 'role', NULL, 'all'][grouping(role_found, source_found) + 1] AS rollup_level,
    coalesce(role_found, '') AS search_role, coalesce(source_found, '') AS source,
    count(*) AS company_count,
    count(*) FILTER (is_passed) AS passed,
    count(*) FILTER (is_searched) AS searched,
    count(*) FILTER (is_searched AND has_contact) AS with_contact,
    count(*) FILTER (is_searched AND has_synced) AS synced,
    synced / nullif(company_count, 0) AS conversion
FROM credited
GROUP BY ROLLUP (role_found, source_found)
