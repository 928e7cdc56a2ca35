SELECT first(id ORDER BY run_timestamp, id) AS id, company_id, url,
    last(title ORDER BY run_timestamp, id) FILTER (title IS NOT NULL) AS title,
    last(location ORDER BY run_timestamp, id) FILTER (location IS NOT NULL) AS location,
    min(run_timestamp) AS first_seen_at, max(run_timestamp) AS last_seen_at, count(*) AS sightings
FROM jobs
GROUP BY company_id, url, CASE WHEN url IS NULL OR url = '' THEN jobs.id END
