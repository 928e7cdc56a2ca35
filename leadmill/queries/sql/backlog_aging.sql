-- uses: unsynced_contacts
WITH items AS (
    SELECT 'lookup' AS queue_name, first_seen_at AS since FROM companies WHERE passed_lookup IS NULL
    UNION ALL
    SELECT 'discovery', coalesce(last_looked_up_at, first_seen_at)
    FROM companies
    WHERE passed_lookup = 'yes' AND contacts_discovered_at IS NULL
    UNION ALL
    SELECT 'export', created_at FROM contacts JOIN unsynced_contacts ON contact_id = id)
SELECT queue_name,
    CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' ELSE '90+' END
        AS age_band,
    count(*) AS waiting, min(since) AS oldest_since
FROM (
    SELECT *,
        (epoch_us(TIMESTAMPTZ '2025-06-09 00:00:00+00') - epoch_us(since)) // 86400000000 AS age
    FROM items)
GROUP BY 1, 2
