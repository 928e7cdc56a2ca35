SELECT DISTINCT email, response_id, received_at, error IS NOT NULL AS failed,
    if(failed, 'error', coalesce(nullif(lower(
        regexp_replace(result, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
    ), ''), 'error')) AS status
FROM verifications
