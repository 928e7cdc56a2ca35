-- uses: pending_contact_queue
WITH typed AS (
    SELECT *, CASE
        WHEN host LIKE '%.%' AND host NOT LIKE '% %' AND NOT EXISTS (
            FROM blocked_domains b WHERE host = b.domain OR ends_with(host, '.' || b.domain))
            THEN 'domain'
        WHEN name <> '' THEN 'company_name'
    END AS lookup_type
    FROM (SELECT *, lower(domain) AS host FROM pending_contact_queue))
SELECT company_id, queue_pos, lookup_type,
    CASE lookup_type WHEN 'domain' THEN domain WHEN 'company_name' THEN name END AS lookup_value,
    CASE WHEN lookup_type IS NOT NULL THEN ['ceo', 'operations', 'marketing'] END AS categories
FROM typed
