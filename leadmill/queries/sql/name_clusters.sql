-- uses: key_scores, all_name_keys, company_name_clean
WITH RECURSIVE reach AS (
    SELECT name_key, name_key AS reached FROM all_name_keys
    UNION
    SELECT name_key, key_b FROM reach JOIN key_scores ON key_a = reached AND score >= 90)
SELECT name_key, min(reached) AS cluster_key, count(*) AS cluster_keys,
    coalesce(sum(posted), 0)::BIGINT AS cluster_postings,
    coalesce(sum(registered), 0)::BIGINT AS cluster_companies
FROM reach
LEFT JOIN (SELECT name_key AS reached, count(*) AS posted FROM company_name_clean GROUP BY 1)
    USING (reached)
LEFT JOIN (SELECT normalized_key AS reached, count(*) AS registered FROM companies GROUP BY 1)
    USING (reached)
GROUP BY name_key
