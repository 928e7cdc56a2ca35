-- uses: dedupe_survivors, key_scores
WITH merges AS MATERIALIZED (
    SELECT id AS company_id, coalesce(first(place ORDER BY score DESC, place), id) AS kept_id
    FROM companies
    LEFT JOIN (
        SELECT * FROM key_scores JOIN dedupe_survivors ON name_key = key_b AND scope = 'registry'
    ) ON key_a = normalized_key AND place <= id
    GROUP BY id)
SELECT m.*,
    (SELECT count(*) FROM jobs JOIN merges o USING (company_id) WHERE o.kept_id = m.company_id)
        AS job_rows,
    (SELECT count(DISTINCT email) + count(*) - count(email)
        FROM contacts JOIN merges o USING (company_id) WHERE o.kept_id = m.company_id)
        AS contact_rows
FROM merges m
