-- uses: contact_candidate_gate, verifier_replies
SELECT c.response_id AS finder_id, v.response_id AS verification_id, c.email, lookup_type,
    lookup_value, found_at, v.received_at AS verified_at
FROM contact_candidate_gate c
JOIN (SELECT DISTINCT response_id, received_at AS found_at FROM finder_responses) USING (response_id)
JOIN verifier_replies v ON v.email = c.email
WHERE status = 'ok' AND v.received_at BETWEEN found_at AND found_at + INTERVAL 24 HOURS
