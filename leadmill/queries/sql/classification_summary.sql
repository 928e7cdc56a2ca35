-- uses: cache_status_route
SELECT (SELECT count(*) FROM postings) AS scraped, count(*) AS after_dedupe,
    count(*) FILTER (status = 'cached_yes') AS cached_yes,
    count(*) FILTER (status = 'cached_no') AS cached_no,
    count(*) FILTER (status = 'pending') AS pending,
    count(*) FILTER (status = 'new') AS new_companies,
    count(*) FILTER (needs_lookup) AS to_enrich
FROM cache_status_route
