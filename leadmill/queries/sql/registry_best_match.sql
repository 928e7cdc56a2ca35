-- uses: registry_match_candidates, normalize_company_names
SELECT seq, name_key, company_id, score,
    CASE WHEN score IS NULL THEN 'none' WHEN score = 100 THEN 'exact' ELSE 'fuzzy' END AS match_type
FROM normalize_company_names
LEFT JOIN (SELECT * FROM registry_match_candidates WHERE match_rank = 1) USING (name_key)
