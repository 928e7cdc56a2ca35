-- uses: key_scores, clean_domains
WITH RECURSIVE traits AS MATERIALIZED (
    SELECT id, 'domain ' || d.domain AS trait
    FROM companies c JOIN clean_domains d ON raw_domain = c.domain
    UNION
    SELECT company_id, 'email ' || nullif(lower(
        regexp_replace(email, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')), '')
    FROM contacts
    WHERE company_id IN (SELECT id FROM companies)),
links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target FROM traits a JOIN traits b USING (trait)
    UNION
    SELECT a.id, b.id
    FROM key_scores
    JOIN companies a ON a.normalized_key = key_a
    JOIN companies b ON b.normalized_key = key_b
    WHERE score >= 90),
reach AS (
    SELECT id AS company_id, id AS reached FROM companies
    UNION
    SELECT company_id, target FROM reach JOIN links ON source = reached)
SELECT company_id, min(reached) AS group_id, count(*) AS group_size,
    bool_or(reached IN (SELECT company_id FROM contacts WHERE synced_at IS NOT NULL)) AS group_synced
FROM reach
GROUP BY company_id
