-- uses: key_scores, company_name_clean
SELECT key_a AS name_key, id AS company_id, score,
    row_number() OVER (PARTITION BY key_a ORDER BY score DESC, id)::INT AS match_rank,
    count(*) OVER (PARTITION BY key_a)::INT AS candidates
FROM key_scores JOIN companies ON normalized_key = key_b
WHERE score >= 90 AND key_a IN (SELECT name_key FROM company_name_clean)
