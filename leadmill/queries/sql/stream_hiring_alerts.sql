-- uses: registry_best_match
SELECT seq, company_id, name AS company_name, score, title, job_url, search_role
FROM postings JOIN registry_best_match USING (seq) JOIN companies ON id = company_id
WHERE lower(passed_lookup) = 'yes'
