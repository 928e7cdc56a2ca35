-- uses: company_qualify, reply_statuses
SELECT id AS company_id, lower(c.passed_lookup) AS old_verdict, c.rejection_reason AS old_reason,
    c.employee_count AS old_count, v.passed_lookup AS new_verdict, v.rejection_reason AS new_reason,
    v.employee_count AS new_count, response_id
FROM companies c
JOIN company_qualify v ON v.request_key = normalized_key
JOIN reply_statuses USING (response_id)
WHERE old_verdict IN ('yes', 'no') AND new_verdict IS NOT NULL
    AND coalesce(received_at > last_looked_up_at, true)
    AND (old_verdict <> new_verdict OR old_reason IS DISTINCT FROM new_reason)
