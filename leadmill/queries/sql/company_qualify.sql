-- uses: reply_verdicts
SELECT * EXCLUDE (received_at)
FROM reply_verdicts
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY received_at DESC, response_id DESC) = 1
