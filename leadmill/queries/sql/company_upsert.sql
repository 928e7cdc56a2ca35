-- uses: company_name_clean, clean_domains
WITH incoming AS (
    SELECT name_key, min(seq) AS first_seq, last(name ORDER BY seq) AS name,
        first(domain ORDER BY seq) FILTER (domain IS NOT NULL) AS domain
    FROM company_name_clean JOIN postings USING (seq) LEFT JOIN clean_domains ON raw_domain = company_site
    GROUP BY name_key)
SELECT
    coalesce(
        c.id,
        (SELECT coalesce(max(id), 0) FROM companies)
            + row_number() OVER (PARTITION BY c.id IS NULL ORDER BY first_seq)) AS id,
    coalesce(i.name, c.name) AS name, coalesce(c.normalized_key, name_key) AS normalized_key,
    coalesce(c.domain, i.domain) AS domain, employee_count, industry, passed_lookup,
    rejection_reason, contacts_discovered_at,
    coalesce(c.first_seen_at, TIMESTAMPTZ '2025-06-09 00:00:00+00') AS first_seen_at,
    last_looked_up_at,
    CASE WHEN c.id IS NULL THEN 'inserted' WHEN name_key IS NULL THEN 'untouched' ELSE 'updated' END
        AS upsert_action
FROM companies c FULL JOIN incoming i ON name_key = c.normalized_key
