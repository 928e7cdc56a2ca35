-- uses: cache_status_route, fuzzy_dedupe, registry_best_match
SELECT seq, name, r.name_key,
    coalesce(
        r.company_id,
        (SELECT coalesce(max(id), 0) FROM companies)
            + row_number() OVER (PARTITION BY status ORDER BY seq)) AS company_id,
    status, score
FROM cache_status_route r JOIN fuzzy_dedupe USING (seq) JOIN registry_best_match USING (seq)
