-- uses: verifier_replies
SELECT email, response_id, received_at, status, status = 'ok' AS is_ok,
    count(*) OVER (PARTITION BY email) AS replies
FROM verifier_replies
QUALIFY row_number() OVER (PARTITION BY email ORDER BY received_at DESC, response_id DESC) = 1
