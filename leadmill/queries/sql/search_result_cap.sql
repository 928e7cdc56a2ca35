SELECT seq, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_day, search_role,
    coalesce(site, '') AS site,
    row_number() OVER (
        PARTITION BY scrape_day, search_role, coalesce(site, '') ORDER BY result_pos, seq
    )::INT AS result_rank,
    company, job_url
FROM postings
QUALIFY result_rank <= 50
