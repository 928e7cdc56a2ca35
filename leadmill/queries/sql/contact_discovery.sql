-- uses: contact_discovery_outcomes
SELECT * FROM contacts
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM contacts)
        + row_number() OVER (ORDER BY first_seen_at, company_id) AS id,
    company_id, first_name, last_name, title, email, 'ok' AS email_status, 'amf' AS email_source,
    TIMESTAMPTZ '2025-06-09 00:00:00+00' AS verified_at,
    TIMESTAMPTZ '2025-06-09 00:00:00+00' AS created_at
FROM (FROM contact_discovery_outcomes ANTI JOIN contacts USING (company_id, email))
JOIN companies ON companies.id = company_id
WHERE outcome = 'verified'
