-- uses: dedupe_survivors, key_scores, company_name_clean
SELECT t.threshold,
    (SELECT count(*) FROM key_scores
        WHERE score >= t.threshold AND key_a < key_b
            AND key_a IN (SELECT name_key FROM company_name_clean)
            AND key_b IN (SELECT name_key FROM company_name_clean)) AS pairs,
    count(name_key) AS survivors,
    count(*) FILTER (best >= t.threshold) AS known_survivors,
    survivors - known_survivors AS new_survivors
FROM unnest([85, 90, 95, 100]) AS t(threshold)
LEFT JOIN dedupe_survivors s ON s.threshold = t.threshold AND scope = 'postings'
LEFT JOIN (
    SELECT key_a AS name_key, max(score) AS best
    FROM key_scores JOIN companies ON normalized_key = key_b
    GROUP BY key_a) USING (name_key)
GROUP BY t.threshold
