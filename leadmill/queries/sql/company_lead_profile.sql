SELECT c.id AS company_id, name,
    CASE
        WHEN p.synced_contacts > 0 THEN 'synced'
        WHEN p.contact_rows > 0 THEN 'has_contact'
        WHEN contacts_discovered_at IS NOT NULL THEN 'searched'
        WHEN lower(passed_lookup) = 'yes' THEN 'passed'
        WHEN lower(passed_lookup) = 'no' THEN 'rejected'
        ELSE 'pending'
    END AS stage,
    coalesce(j.job_rows, 0) AS job_rows, coalesce(j.roles, []) AS roles, last_title, last_job_at,
    coalesce(p.contact_rows, 0) AS contact_rows, coalesce(p.synced_contacts, 0) AS synced_contacts
FROM companies c
LEFT JOIN (
    SELECT company_id, count(*) AS job_rows, list_sort(list_distinct(list(search_role))) AS roles,
        last(title ORDER BY run_timestamp, id) AS last_title, max(run_timestamp) AS last_job_at
    FROM jobs
    GROUP BY company_id) j ON j.company_id = c.id
LEFT JOIN (
    SELECT company_id, count(*) AS contact_rows, count(synced_at) AS synced_contacts
    FROM contacts
    GROUP BY company_id) p ON p.company_id = c.id
