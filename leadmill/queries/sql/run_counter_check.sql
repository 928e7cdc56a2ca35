WITH moments AS (
    SELECT 'company' AS kind, first_seen_at AS moment FROM companies
    UNION ALL SELECT 'job', run_timestamp FROM jobs
    UNION ALL SELECT 'contact', created_at FROM contacts
    UNION ALL SELECT 'sync', synced_at FROM contacts),
owned AS (
    SELECT id, kind
    FROM moments
    ASOF JOIN (FROM runs QUALIFY id = max(id) OVER (PARTITION BY started_at)) ON moment >= started_at
    WHERE coalesce(moment <= finished_at, true))
SELECT id AS run_id,
    CASE
        WHEN error IS NOT NULL THEN 'failed'
        WHEN finished_at IS NULL THEN 'unfinished'
        WHEN jobs_scraped = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    companies_stored, jobs_stored, contacts_stored, contacts_stamped,
    companies_new - companies_stored AS companies_gap,
    contacts_found - contacts_stored AS contacts_gap,
    contacts_synced - contacts_stamped AS synced_gap
FROM runs
JOIN (
    SELECT id, count(*) FILTER (kind = 'company') AS companies_stored,
        count(*) FILTER (kind = 'job') AS jobs_stored,
        count(*) FILTER (kind = 'contact') AS contacts_stored,
        count(*) FILTER (kind = 'sync') AS contacts_stamped
    FROM runs LEFT JOIN owned USING (id)
    GROUP BY id) USING (id)
