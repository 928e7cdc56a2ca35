SELECT p.id AS contact_id, email, first_name, last_name, title, name AS company_name,
    domain AS company_domain
FROM contacts p JOIN companies c ON c.id = company_id
WHERE email_status = 'ok' AND email IS NOT NULL AND synced_at IS NULL
