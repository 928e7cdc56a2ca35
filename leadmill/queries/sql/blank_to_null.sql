SELECT seq, nullif(title, '') AS title, nullif(job_url, '') AS job_url,
    nullif(location, '') AS location, nullif(site, '') AS site,
    nullif(search_role, '') AS search_role
FROM postings
