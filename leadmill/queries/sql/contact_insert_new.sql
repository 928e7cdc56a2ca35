-- uses: contact_request_build, contact_candidate_gate, normalize_verification
WITH decided AS (
    SELECT company_id, response_id, email, queue_pos,
        CASE
            WHEN EXISTS (FROM contacts c WHERE c.company_id = r.company_id AND c.email = g.email)
                THEN 'exists'
            WHEN response_id = min(response_id) OVER (PARTITION BY company_id, email)
                THEN 'inserted'
            ELSE 'duplicate'
        END AS insert_action
    FROM contact_request_build r JOIN contact_candidate_gate g USING (lookup_type, lookup_value)
    WHERE email IN (SELECT email FROM normalize_verification WHERE is_ok))
SELECT * EXCLUDE (queue_pos),
    CASE WHEN insert_action = 'inserted' THEN (SELECT coalesce(max(id), 0) FROM contacts)
        + row_number() OVER (PARTITION BY insert_action ORDER BY queue_pos, response_id)
    END AS contact_id
FROM decided
