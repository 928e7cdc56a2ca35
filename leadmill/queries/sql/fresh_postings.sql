SELECT advert_url, count(*) AS sightings, count(DISTINCT search_role) AS roles,
    min(seq) AS first_seq, arg_min_null(company, seq) AS company, arg_min_null(title, seq) AS title
FROM (SELECT *, regexp_extract(job_url, '^[^?#]*') AS advert_url FROM postings)
ANTI JOIN (SELECT regexp_extract(url, '^[^?#]*') AS advert_url FROM jobs) USING (advert_url)
WHERE advert_url <> ''
GROUP BY advert_url
