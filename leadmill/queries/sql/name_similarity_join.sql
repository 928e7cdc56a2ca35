-- uses: key_scores, company_name_clean
SELECT *
FROM key_scores
WHERE score >= 90 AND key_a < key_b
    AND key_a IN (SELECT name_key FROM company_name_clean)
    AND key_b IN (SELECT name_key FROM company_name_clean)
