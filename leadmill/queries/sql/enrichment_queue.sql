-- uses: company_resolution
SELECT company_id, min(seq) AS first_seq, arg_min(status, seq) AS status, arg_min(name, seq) AS name,
    arg_min(name_key, seq) AS request_key, count(*) AS survivors
FROM company_resolution r
WHERE r.status IN ('new', 'pending')
GROUP BY company_id
