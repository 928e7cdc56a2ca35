-- uses: contact_discovery_outcomes
SELECT c.* REPLACE (
    coalesce(o.contacts_discovered_at, c.contacts_discovered_at) AS contacts_discovered_at)
FROM companies c LEFT JOIN contact_discovery_outcomes o ON company_id = id
