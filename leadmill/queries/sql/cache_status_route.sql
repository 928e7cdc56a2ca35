-- uses: fuzzy_dedupe, registry_best_match
SELECT seq, m.name_key, company_id,
    CASE
        WHEN company_id IS NULL THEN 'new'
        WHEN lower(passed_lookup) IN ('yes', 'no') THEN 'cached_' || lower(passed_lookup)
        ELSE 'pending'
    END AS status,
    status IN ('new', 'pending') AS needs_lookup
FROM fuzzy_dedupe
JOIN registry_best_match m USING (seq)
LEFT JOIN companies ON id = company_id
