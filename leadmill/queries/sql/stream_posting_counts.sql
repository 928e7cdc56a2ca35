-- uses: normalize_company_names
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, search_role,
    count(*) AS posting_count, count(*) FILTER (usable) AS named_count
FROM (
    SELECT *, to_timestamp((epoch_us(posted_at) // 21600000000 - back) * 21600) AS window_start
    FROM postings JOIN normalize_company_names USING (seq), range(4) AS slides(back)
    WHERE posted_at > scraped_at - INTERVAL 24 HOURS AND posted_at <= scraped_at)
GROUP BY window_start, search_role
