-- uses: fuzzy_dedupe, key_scores, company_name_clean
SELECT p.seq, p.name_key, s.seq AS survivor_seq, s.name_key AS survivor_key, score
FROM company_name_clean p
JOIN key_scores ON key_a = p.name_key
JOIN fuzzy_dedupe s ON s.name_key = key_b AND s.seq <= p.seq
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY score DESC, s.seq) = 1
