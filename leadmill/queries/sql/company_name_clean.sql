-- uses: normalize_company_names
SELECT seq, name, name_key, title, job_url, location, site, search_role
FROM postings JOIN normalize_company_names USING (seq)
WHERE usable
