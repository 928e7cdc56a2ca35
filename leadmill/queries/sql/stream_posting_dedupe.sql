SELECT job_url, first(seq ORDER BY scraped_at, seq) AS first_seq,
    first(company ORDER BY scraped_at, seq) AS company,
    first(title ORDER BY scraped_at, seq) AS title,
    min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at, count(*) AS sightings
FROM postings
WHERE job_url <> ''
GROUP BY job_url
