-- uses: contact_lookup_join, normalize_verification
SELECT company_id,
    CASE
        WHEN lookup_type IS NULL THEN 'no_request'
        WHEN NOT answered THEN 'awaiting_finder'
        WHEN email IS NULL THEN 'no_candidate'
        WHEN status IS NULL THEN 'awaiting_verifier'
        WHEN is_ok THEN 'verified'
        ELSE 'rejected'
    END AS outcome,
    email, first_name, last_name, title, status AS verifier_status,
    CASE WHEN outcome NOT LIKE 'awaiting%' THEN TIMESTAMPTZ '2025-06-09 00:00:00+00' END
        AS contacts_discovered_at
FROM contact_lookup_join LEFT JOIN normalize_verification USING (email)
