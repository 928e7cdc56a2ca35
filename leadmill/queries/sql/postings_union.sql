SELECT seq, scrape_day, search_role, site, result_pos,
    row_number() OVER (PARTITION BY scrape_day ORDER BY role_no, site_no, result_pos, seq) - 1
        AS run_pos
FROM (
    SELECT *, (scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_day,
        list_position(['data engineer', 'analytics engineer', 'data analyst',
            'AI engineer', 'AI consultant', 'data consultant'], search_role) AS role_no,
        list_position(['linkedin', 'indeed'], site) AS site_no
    FROM postings)
WHERE role_no > 0 AND site_no > 0
