-- uses: normalize_company_names
SELECT (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_day, search_role, coalesce(site, '') AS site,
    count(*) AS posting_count,
    count(*) FILTER (name = '') AS no_name,
    count(*) FILTER (name <> '' AND name_key = '') AS empty_key,
    count(*) FILTER (job_url IS NULL OR job_url = '') AS no_url,
    count(nullif(job_url, '')) - count(DISTINCT nullif(job_url, '')) AS repeated_url,
    count(*) FILTER (posted_at IS NULL) AS undated,
    count(*) FILTER (posted_at <= scraped_at - INTERVAL 24 HOURS) AS stale,
    count(*) FILTER (posted_at > scraped_at) AS future_dated
FROM postings JOIN normalize_company_names USING (seq)
GROUP BY 1, 2, 3
