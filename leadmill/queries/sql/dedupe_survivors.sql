-- uses: key_scores, company_name_clean, postings_union
-- The places that survive in each sequence that is deduplicated: all postings at four thresholds,
-- each scrape day, and the registry. The walk visits keys one by one and carries those dropped.
WITH RECURSIVE firsts AS MATERIALIZED (
    SELECT 'postings' AS scope, threshold, name_key, min(seq) AS place
    FROM company_name_clean, unnest([85, 90, 95, 100]) AS thresholds(threshold)
    GROUP BY ALL
    UNION ALL
    SELECT scrape_day::VARCHAR, 90, name_key, min(run_pos)
    FROM company_name_clean JOIN postings_union USING (seq)
    GROUP BY scrape_day, name_key
    UNION ALL
    SELECT 'registry', 90, normalized_key, min(id)
    FROM companies
    WHERE normalized_key <> ''
    GROUP BY normalized_key),
contested AS MATERIALIZED (
    SELECT later.scope, later.threshold, later.place, list(earlier.place) AS rivals,
        row_number() OVER (PARTITION BY later.scope, later.threshold ORDER BY later.place) AS step
    FROM firsts later
    JOIN key_scores ON key_a = later.name_key AND score >= later.threshold
    JOIN firsts earlier ON earlier.name_key = key_b AND earlier.place < later.place
        AND earlier.scope = later.scope AND earlier.threshold = later.threshold
    GROUP BY later.scope, later.threshold, later.place),
walk AS (
    SELECT DISTINCT scope, threshold, 0::BIGINT AS step, []::BIGINT[] AS dropped FROM contested
    UNION ALL
    SELECT w.scope, w.threshold, c.step,
        if(list_has_all(dropped, rivals), dropped, list_append(dropped, c.place))
    FROM walk w
    JOIN contested c ON c.scope = w.scope AND c.threshold = w.threshold AND c.step = w.step + 1)
SELECT *
FROM firsts
ANTI JOIN (SELECT scope, threshold, dropped[-1] AS place FROM walk) USING (scope, threshold, place)
