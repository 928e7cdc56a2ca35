SELECT id AS company_id, name, domain, first_seen_at,
    row_number() OVER (ORDER BY first_seen_at, id) AS queue_pos
FROM companies
WHERE passed_lookup = 'yes' AND contacts_discovered_at IS NULL
