-- uses: normalize_verification
SELECT id, c.email_status AS old_status, coalesce(status, c.email_status) AS email_status,
    coalesce(received_at, c.verified_at) AS verified_at, status IS NOT NULL AS refreshed
FROM contacts c
LEFT JOIN normalize_verification v
    ON v.email = c.email AND status <> 'error' AND coalesce(received_at > c.verified_at, true)
